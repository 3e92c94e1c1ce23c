WITH pairs AS (SELECT user_id, count(*) AS times FROM question_likes GROUP BY user_id, question_id)
SELECT u.id AS user_id, avg(times) AS average_karma
FROM users u LEFT JOIN pairs ON pairs.user_id = u.id
GROUP BY u.id

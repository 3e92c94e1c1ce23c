WITH likes AS (SELECT * FROM question_likes WHERE user_id IN (SELECT id FROM users))
SELECT u.id AS user_id, count(DISTINCT q.id) AS num_questions, count(l.id) AS likes_received,
       count(*) FILTER (l.user_id = u.id) AS self_likes,
       likes_received / nullif(num_questions, 0) AS likes_per_question
FROM users u
LEFT JOIN questions q ON q.author_id = u.id
LEFT JOIN likes l ON l.question_id = q.id
GROUP BY u.id

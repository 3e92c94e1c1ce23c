SELECT u.id AS user_id, count(l.id) AS num_likes, count(DISTINCT l.question_id) AS num_questions,
       num_likes / nullif(num_questions, 0) AS average_karma
FROM users u LEFT JOIN question_likes l ON l.user_id = u.id
GROUP BY u.id

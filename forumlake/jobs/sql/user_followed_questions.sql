SELECT u.id AS source_id, q.*
FROM users u
JOIN question_followers f ON f.user_id = u.id
JOIN questions q ON q.id = f.question_id

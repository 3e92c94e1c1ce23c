SELECT q.id AS source_id, u.*
FROM questions q
JOIN question_followers f ON f.question_id = q.id
JOIN users u ON u.id = f.user_id

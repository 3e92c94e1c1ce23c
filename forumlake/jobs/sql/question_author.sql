SELECT q.id AS source_id, u.*
FROM questions q LEFT JOIN users u ON u.id = q.author_id

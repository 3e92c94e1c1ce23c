SELECT u.id AS source_id, q.*
FROM users u JOIN questions q ON q.author_id = u.id

SELECT u.id AS source_id, r.*
FROM users u JOIN replies r ON r.user_id = u.id

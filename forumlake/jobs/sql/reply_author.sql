SELECT r.id AS source_id, u.*
FROM replies r LEFT JOIN users u ON u.id = r.user_id

SELECT r.id AS source_id, q.*
FROM replies r LEFT JOIN questions q ON q.id = r.question_id

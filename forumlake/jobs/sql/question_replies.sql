SELECT q.id AS source_id, r.*
FROM questions q JOIN replies r ON r.question_id = q.id

WITH RECURSIVE reached AS (
    SELECT r.id, r.question_id, [r.id] AS path
    FROM replies r ANTI JOIN replies p ON p.id = r.parent_id AND p.question_id = r.question_id
    UNION ALL
    SELECT r.id, r.question_id, list_append(p.path, r.id)
    FROM replies r JOIN reached p ON p.id = r.parent_id AND p.question_id = r.question_id
), placed AS (
    SELECT id, row_number() OVER (PARTITION BY question_id ORDER BY path) AS place,
           (len(path) - 1)::INT AS depth
    FROM reached
)
SELECT id, question_id, place, depth FROM replies LEFT JOIN placed USING (id)

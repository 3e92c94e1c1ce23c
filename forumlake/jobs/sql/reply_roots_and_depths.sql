WITH RECURSIVE reached AS (
    SELECT id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'dangling' END AS status,
           id AS root_id, 0 AS depth
    FROM replies WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT r.id, status, root_id, depth + 1 FROM replies r JOIN reached ON reached.id = r.parent_id
)
SELECT id, coalesce(status, 'cyclic') AS status, root_id, depth
FROM replies LEFT JOIN reached USING (id)

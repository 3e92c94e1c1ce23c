WITH RECURSIVE ancestry AS (
    SELECT id, parent_id AS ancestor_id FROM replies
    UNION
    SELECT a.id, r.parent_id FROM ancestry a JOIN replies r ON r.id = a.ancestor_id
)
SELECT id, min(ancestor_id) AS cycle_id, count(*) AS cycle_length
FROM ancestry GROUP BY id HAVING bool_or(ancestor_id = id)

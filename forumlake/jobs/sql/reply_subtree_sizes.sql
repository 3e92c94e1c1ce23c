WITH RECURSIVE ancestry AS (
    SELECT id, parent_id AS ancestor_id FROM replies
    UNION
    SELECT a.id, r.parent_id FROM ancestry a JOIN replies r ON r.id = a.ancestor_id
), subtrees AS (
    SELECT id, id AS member_id, 0 AS steps FROM replies
    WHERE id NOT IN (SELECT id FROM ancestry WHERE ancestor_id = id)
    UNION ALL
    SELECT s.id, r.id, steps + 1 FROM subtrees s JOIN replies r ON r.parent_id = s.member_id
), measured AS (
    SELECT id, count(*) - 1 AS num_descendants, max(steps) AS height FROM subtrees GROUP BY id
)
SELECT r.id, (SELECT count(*) FROM replies c WHERE c.parent_id = r.id) AS num_children,
       num_descendants, height
FROM replies r LEFT JOIN measured ON measured.id = r.id

WITH RECURSIVE ancestry AS (
    SELECT id, question_id, parent_id AS ancestor_id FROM replies
    UNION
    SELECT a.id, a.question_id, r.parent_id
    FROM ancestry a JOIN replies r ON r.id = a.ancestor_id AND r.question_id = a.question_id
)
SELECT r.id, r.question_id, r.parent_id,
       CASE WHEN p.id IS NULL THEN 'missing_parent'
            WHEN p.question_id <> r.question_id THEN 'other_question'
            WHEN r.id IN (SELECT id FROM ancestry GROUP BY id HAVING min(ancestor_id) = id)
                THEN 'cycle' END AS reason
FROM replies r LEFT JOIN replies p ON p.id = r.parent_id
WHERE r.parent_id IS NOT NULL AND reason IS NOT NULL

-- Which call gets which new id depends on the batches. This is the result for a single batch.
WITH calls AS (
    SELECT DISTINCT seq, id, body, parent_id, question_id, user_id FROM reply_saves
    WHERE body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
), versions AS (
    SELECT NULL AS seq, id, body, parent_id, question_id, user_id FROM replies
    UNION ALL
    SELECT * FROM calls WHERE id IN (SELECT id FROM replies)
)
SELECT 'stored' AS origin, id AS origin_key, id, body, parent_id, question_id, user_id
FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq IS NULL, seq DESC) = 1
UNION ALL
SELECT 'inserted', seq,
       (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq),
       body, parent_id, question_id, user_id
FROM calls WHERE id IS NULL

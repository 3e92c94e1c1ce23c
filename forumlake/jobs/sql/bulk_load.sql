WITH lines AS (
    SELECT *,
        TRY_CAST(regexp_extract(id_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(parent_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS parent_id,
        TRY_CAST(regexp_extract(question_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS question_id,
        TRY_CAST(regexp_extract(user_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
        (id IS NULL AND id_text IS NOT NULL)
        OR (parent_id IS NULL AND parent_text IS NOT NULL)
        OR (question_id IS NULL AND question_text IS NOT NULL)
        OR (user_id IS NULL AND user_text IS NOT NULL) AS unreadable
    FROM (SELECT DISTINCT * FROM raw_replies)
), accepted AS (
    SELECT * FROM lines WHERE batch_no NOT IN (
        SELECT batch_no FROM lines
        WHERE unreadable OR body IS NULL OR question_text IS NULL OR user_text IS NULL
           OR id IN (SELECT id FROM replies)
           OR id IN (SELECT id FROM lines GROUP BY id HAVING count(*) > 1)
    )
), with_own_id AS (
    SELECT id, body, parent_id, question_id, user_id FROM replies
    UNION ALL
    SELECT id, body, parent_id, question_id, user_id FROM accepted WHERE id IS NOT NULL
)
SELECT * FROM with_own_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM with_own_id) + row_number() OVER (ORDER BY seq),
       body, parent_id, question_id, user_id
FROM accepted WHERE id IS NULL

WITH ids AS (
    SELECT id, true AS is_stored FROM replies
    UNION ALL
    SELECT TRY_CAST(regexp_extract(id_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT), false
    FROM (SELECT DISTINCT seq, id_text FROM raw_replies)
)
SELECT id, count(*) AS num_rows, bool_or(is_stored) AS is_stored
FROM ids WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1

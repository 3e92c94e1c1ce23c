WITH drafts AS (
    SELECT *, vals[1] AS title, vals[2] AS body,
           (SELECT min(id) FROM users WHERE fname = vals[3]) AS author_id
    FROM (SELECT DISTINCT * FROM import_rows WHERE table_name = 'questions')
)
SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id,
       seq, title, body, author_id
FROM drafts WHERE batch_no NOT IN (
    SELECT batch_no FROM drafts
    WHERE len(vals) <> 3 OR title IS NULL OR body IS NULL OR author_id IS NULL
)

WITH calls AS (
    SELECT DISTINCT * FROM question_saves
    WHERE title IS NOT NULL AND body IS NOT NULL AND author_id IS NOT NULL
), created AS (
    SELECT NULL AS seq, id, title, body, author_id FROM questions
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq),
           title, body, author_id
    FROM calls WHERE id IS NULL
), versions AS (
    SELECT * FROM created
    UNION ALL
    SELECT c.seq, c.id, c.title, c.body, c.author_id
    FROM calls c JOIN created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
)
SELECT id, row_number() OVER in_order AS version, seq AS from_seq,
       lead(seq) OVER in_order AS to_seq, title, body, author_id
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY seq NULLS FIRST)

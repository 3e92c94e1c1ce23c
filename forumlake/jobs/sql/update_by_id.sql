WITH edits AS (
    SELECT * FROM question_saves
    WHERE title IS NOT NULL AND body IS NOT NULL AND author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT q.id, coalesce(e.title, q.title) AS title, coalesce(e.body, q.body) AS body,
       coalesce(e.author_id, q.author_id) AS author_id, e.seq AS applied_seq,
       (e.title <> q.title OR e.body <> q.body OR e.author_id <> q.author_id) IS TRUE AS changed
FROM questions q LEFT JOIN edits e ON e.id = q.id

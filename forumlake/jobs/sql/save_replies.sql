WITH calls AS (
    SELECT DISTINCT * FROM reply_saves
    WHERE body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
), created AS (
    SELECT NULL AS seq, id, body, parent_id, question_id, user_id FROM replies
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq),
           body, parent_id, question_id, user_id
    FROM calls WHERE id IS NULL
), versions AS (
    SELECT * FROM created
    UNION ALL
    SELECT c.seq, c.id, c.body, c.parent_id, c.question_id, c.user_id
    FROM calls c JOIN created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
)
SELECT id, body, parent_id, question_id, user_id FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq IS NULL, seq DESC) = 1

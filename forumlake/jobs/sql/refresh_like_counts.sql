WITH calls AS (
    SELECT DISTINCT * FROM edge_saves
    WHERE table_name = 'question_likes' AND user_id IS NOT NULL AND question_id IS NOT NULL
), created AS (
    SELECT NULL AS seq, id, user_id, question_id FROM question_likes
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY seq),
           user_id, question_id
    FROM calls WHERE id IS NULL
), versions AS (
    SELECT * FROM created
    UNION ALL
    SELECT c.seq, c.id, c.user_id, c.question_id
    FROM calls c JOIN created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
), likes AS (
    SELECT question_id, 'before' AS moment FROM question_likes
    UNION ALL
    SELECT question_id, 'after' FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq IS NULL, seq DESC) = 1
)
SELECT question_id, count(*) FILTER (moment = 'before') AS likes_before,
       count(*) FILTER (moment = 'after') AS likes_after
FROM likes GROUP BY question_id

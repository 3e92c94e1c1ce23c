WITH follow_calls AS (
    SELECT DISTINCT * FROM edge_saves
    WHERE table_name = 'question_followers' AND question_id IS NOT NULL AND user_id IS NOT NULL
), follow_created AS (
    SELECT NULL AS seq, id, question_id, user_id FROM question_followers
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM question_followers) + row_number() OVER (ORDER BY seq),
           question_id, user_id
    FROM follow_calls WHERE id IS NULL
), follow_versions AS (
    SELECT * FROM follow_created
    UNION ALL
    SELECT c.seq, c.id, c.question_id, c.user_id
    FROM follow_calls c JOIN follow_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
), like_calls AS (
    SELECT DISTINCT * FROM edge_saves
    WHERE table_name = 'question_likes' AND user_id IS NOT NULL AND question_id IS NOT NULL
), like_created AS (
    SELECT NULL AS seq, id, user_id, question_id FROM question_likes
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY seq),
           user_id, question_id
    FROM like_calls WHERE id IS NULL
), like_versions AS (
    SELECT * FROM like_created
    UNION ALL
    SELECT c.seq, c.id, c.user_id, c.question_id
    FROM like_calls c JOIN like_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
)
SELECT table_name, id, user_id, question_id
FROM (
    SELECT 'question_followers' AS table_name, * FROM follow_versions
    UNION ALL BY NAME SELECT 'question_likes' AS table_name, * FROM like_versions
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq IS NULL, seq DESC) = 1

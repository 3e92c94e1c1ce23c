WITH user_calls AS (
    SELECT DISTINCT * FROM user_saves
    WHERE fname IS NOT NULL AND lname IS NOT NULL
), user_created AS (
    SELECT NULL AS seq, id, fname, lname FROM users
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq),
           fname, lname
    FROM user_calls WHERE id IS NULL
), user_versions AS (
    SELECT * FROM user_created
    UNION ALL
    SELECT c.seq, c.id, c.fname, c.lname
    FROM user_calls c
    JOIN user_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
), question_calls AS (
    SELECT DISTINCT * FROM question_saves
    WHERE title IS NOT NULL AND body IS NOT NULL AND author_id IS NOT NULL
), question_created AS (
    SELECT NULL AS seq, id, title, body, author_id FROM questions
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq),
           title, body, author_id
    FROM question_calls WHERE id IS NULL
), question_versions AS (
    SELECT * FROM question_created
    UNION ALL
    SELECT c.seq, c.id, c.title, c.body, c.author_id
    FROM question_calls c
    JOIN question_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
), reply_calls AS (
    SELECT DISTINCT * FROM reply_saves
    WHERE body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
), reply_created AS (
    SELECT NULL AS seq, id, body, parent_id, question_id, user_id FROM replies
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq),
           body, parent_id, question_id, user_id
    FROM reply_calls WHERE id IS NULL
), reply_versions AS (
    SELECT * FROM reply_created
    UNION ALL
    SELECT c.seq, c.id, c.body, c.parent_id, c.question_id, c.user_id
    FROM reply_calls c
    JOIN reply_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
), follow_calls AS (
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
    FROM follow_calls c
    JOIN follow_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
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
    FROM like_calls c
    JOIN like_created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
)
SELECT table_name, id, fname, lname, title, body, author_id, parent_id, question_id, user_id
FROM (
    SELECT 'users' AS table_name, * FROM user_versions
    UNION ALL BY NAME SELECT 'questions' AS table_name, * FROM question_versions
    UNION ALL BY NAME SELECT 'replies' AS table_name, * FROM reply_versions
    UNION ALL BY NAME SELECT 'question_followers' AS table_name, * FROM follow_versions
    UNION ALL BY NAME SELECT 'question_likes' AS table_name, * FROM like_versions
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq IS NULL, seq DESC) = 1

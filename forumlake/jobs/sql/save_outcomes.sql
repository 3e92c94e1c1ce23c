WITH calls (feed, target, seq, id, is_valid) AS (
    SELECT 'user_saves', 'users', seq, id, fname IS NOT NULL AND lname IS NOT NULL
    FROM user_saves
    UNION
    SELECT 'question_saves', 'questions', seq, id,
           title IS NOT NULL AND body IS NOT NULL AND author_id IS NOT NULL
    FROM question_saves
    UNION
    SELECT 'reply_saves', 'replies', seq, id,
           body IS NOT NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
    FROM reply_saves
    UNION
    SELECT 'edge_saves', table_name, seq, id,
           table_name IN ('question_followers', 'question_likes')
           AND user_id IS NOT NULL AND question_id IS NOT NULL
    FROM edge_saves
), existing (target, id) AS (
    SELECT 'users', id FROM users
    UNION ALL SELECT 'questions', id FROM questions
    UNION ALL SELECT 'question_followers', id FROM question_followers
    UNION ALL SELECT 'replies', id FROM replies
    UNION ALL SELECT 'question_likes', id FROM question_likes
), inserts AS (
    SELECT feed, target, seq,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY target ORDER BY seq) AS id
    FROM calls
    LEFT JOIN (SELECT target, max(id) AS highest FROM existing GROUP BY target) USING (target)
    WHERE is_valid AND calls.id IS NULL
)
SELECT c.feed, c.seq,
       CASE WHEN NOT c.is_valid THEN 'rejected'
            WHEN c.id IS NULL THEN 'inserted'
            WHEN existing.id IS NOT NULL OR earlier.seq < c.seq THEN 'updated'
            ELSE 'ignored' END AS outcome,
       coalesce(own.id, c.id) AS id
FROM calls c
LEFT JOIN inserts own ON own.feed = c.feed AND own.seq = c.seq
LEFT JOIN inserts earlier ON earlier.target = c.target AND earlier.id = c.id
LEFT JOIN existing ON existing.target = c.target AND existing.id = c.id

WITH calls AS (
    SELECT DISTINCT seq, user_id, question_id, table_name,
           make_timestamp(epoch_us(saved_at)) AS called_at
    FROM edge_saves WHERE user_id IS NOT NULL AND saved_at IS NOT NULL
), gaps AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY user_id ORDER BY called_at, seq) AS gap
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY called_at, seq) AS visit
    FROM gaps
)
SELECT user_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS num_calls,
       count(*) FILTER (table_name = 'question_likes') AS num_like_calls,
       count(DISTINCT question_id) AS num_questions
FROM numbered GROUP BY user_id, visit

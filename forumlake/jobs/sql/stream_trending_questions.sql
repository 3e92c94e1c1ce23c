WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(saved_at)))
           - to_hours(unnest([0, 6, 12, 18])) AS window_start, question_id, user_id
    FROM edge_saves
    WHERE table_name = 'question_likes' AND id IS NULL AND saved_at IS NOT NULL
      AND user_id IS NOT NULL AND question_id IN (SELECT id FROM questions)
), counts AS (
    SELECT window_start, question_id, count(DISTINCT user_id) AS num_likers
    FROM windowed GROUP BY window_start, question_id
)
SELECT window_start, (row_number() OVER best_first)::INT AS place, question_id, num_likers
FROM counts
WINDOW best_first AS (PARTITION BY window_start ORDER BY num_likers DESC, question_id)
QUALIFY place <= 5

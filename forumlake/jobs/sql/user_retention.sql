WITH actions AS (
    SELECT author_id AS user_id, saved_at FROM question_saves
    WHERE id IS NULL AND title IS NOT NULL AND body IS NOT NULL
    UNION ALL
    SELECT user_id, saved_at FROM reply_saves
    WHERE id IS NULL AND body IS NOT NULL AND question_id IS NOT NULL
    UNION ALL
    SELECT user_id, saved_at FROM edge_saves
    WHERE id IS NULL AND question_id IS NOT NULL
      AND table_name IN ('question_followers', 'question_likes')
), days AS (
    SELECT user_id, make_timestamp(epoch_us(saved_at))::DATE AS day FROM actions
    WHERE user_id IS NOT NULL AND saved_at IS NOT NULL
), cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM days GROUP BY user_id
)
SELECT cohort_day, (day - cohort_day)::INT AS days_since, cohort_size,
       count(DISTINCT user_id) AS num_active, num_active / cohort_size AS retention
FROM days JOIN cohorts USING (user_id) GROUP BY cohort_day, day, cohort_size

WITH deliveries AS (
    SELECT seq, table_name, date_trunc('hour', make_timestamp(epoch_us(saved_at))) AS hour_start,
           CASE WHEN user_id IS NULL OR question_id IS NULL
                  OR table_name NOT IN ('question_followers', 'question_likes') THEN 'rejected'
                WHEN id IS NULL THEN 'insert'
                ELSE 'update' END AS kind
    FROM edge_saves WHERE saved_at IS NOT NULL
)
SELECT hour_start, table_name, count(DISTINCT seq) AS num_calls,
       count(DISTINCT seq) FILTER (kind = 'insert') AS num_inserts,
       count(DISTINCT seq) FILTER (kind = 'update') AS num_updates,
       count(DISTINCT seq) FILTER (kind = 'rejected') AS num_rejected,
       count(*) - count(DISTINCT seq) AS num_repeats
FROM deliveries GROUP BY hour_start, table_name

SELECT 'question_followers' AS table_name, user_id, question_id, min(id) AS id, count(*) AS num_rows
FROM question_followers GROUP BY user_id, question_id
UNION ALL
SELECT 'question_likes', user_id, question_id, min(id), count(*)
FROM question_likes GROUP BY user_id, question_id

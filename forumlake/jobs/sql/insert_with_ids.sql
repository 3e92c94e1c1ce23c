SELECT (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY seq) AS id, *
FROM (
    SELECT DISTINCT seq, user_id, question_id FROM edge_saves
    WHERE table_name = 'question_likes' AND id IS NULL
      AND user_id IS NOT NULL AND question_id IS NOT NULL
)

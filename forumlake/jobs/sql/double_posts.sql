SELECT 'questions' AS table_name, id,
       min(id) OVER (PARTITION BY title, body, author_id) AS original_id
FROM questions QUALIFY id <> original_id
UNION ALL
SELECT 'replies', id,
       min(id) OVER (PARTITION BY body, parent_id, question_id, user_id) AS original_id
FROM replies QUALIFY id <> original_id

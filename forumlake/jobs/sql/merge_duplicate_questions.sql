WITH replacements AS (
    SELECT id AS old_question_id,
           min(id) OVER (PARTITION BY author_id, title, body) AS new_question_id
    FROM questions QUALIFY id <> new_question_id
), referring AS (
    SELECT 'questions' AS table_name, id, id AS question_id FROM questions
    UNION ALL SELECT 'question_followers', id, question_id FROM question_followers
    UNION ALL SELECT 'replies', id, question_id FROM replies
    UNION ALL SELECT 'question_likes', id, question_id FROM question_likes
)
SELECT table_name, id, old_question_id, new_question_id
FROM referring JOIN replacements ON question_id = old_question_id

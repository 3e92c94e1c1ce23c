WITH all_rows AS (
    SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'questions' AS table_name, * FROM questions
    UNION ALL BY NAME SELECT 'question_followers' AS table_name, * FROM question_followers
    UNION ALL BY NAME SELECT 'replies' AS table_name, * FROM replies
    UNION ALL BY NAME SELECT 'question_likes' AS table_name, * FROM question_likes
)
SELECT table_name, id, fname, lname, title, body, author_id, parent_id, question_id, user_id
FROM all_rows

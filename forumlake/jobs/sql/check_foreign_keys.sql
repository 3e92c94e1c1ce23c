WITH keys (table_name, column_name, target, id, target_id) AS (
    SELECT 'questions', 'author_id', 'users', id, author_id FROM questions
    UNION ALL
    SELECT 'replies', 'parent_id', 'replies', id, parent_id FROM replies
    UNION ALL
    SELECT 'question_followers', 'user_id', 'users', id, user_id FROM question_followers
    UNION ALL
    SELECT 'question_followers', 'question_id', 'questions', id, question_id FROM question_followers
    UNION ALL
    SELECT 'replies', 'user_id', 'users', id, user_id FROM replies
    UNION ALL
    SELECT 'replies', 'question_id', 'questions', id, question_id FROM replies
    UNION ALL
    SELECT 'question_likes', 'user_id', 'users', id, user_id FROM question_likes
    UNION ALL
    SELECT 'question_likes', 'question_id', 'questions', id, question_id FROM question_likes
), targets (target, target_id) AS (
    SELECT 'users', id FROM users
    UNION ALL SELECT 'questions', id FROM questions
    UNION ALL SELECT 'replies', id FROM replies
)
SELECT table_name, column_name, id, target_id AS missing_id
FROM keys ANTI JOIN targets USING (target, target_id)
WHERE target_id IS NOT NULL

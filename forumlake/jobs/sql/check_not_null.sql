WITH edge_calls AS (
    SELECT * FROM edge_saves WHERE table_name IN ('question_followers', 'question_likes')
)
SELECT 'users' AS table_name, seq, 'fname' AS column_name, id FROM user_saves WHERE fname IS NULL
UNION SELECT 'users', seq, 'lname', id FROM user_saves WHERE lname IS NULL
UNION SELECT 'questions', seq, 'title', id FROM question_saves WHERE title IS NULL
UNION SELECT 'questions', seq, 'body', id FROM question_saves WHERE body IS NULL
UNION SELECT 'questions', seq, 'author_id', id FROM question_saves WHERE author_id IS NULL
UNION SELECT 'replies', seq, 'body', id FROM reply_saves WHERE body IS NULL
UNION SELECT 'replies', seq, 'question_id', id FROM reply_saves WHERE question_id IS NULL
UNION SELECT 'replies', seq, 'user_id', id FROM reply_saves WHERE user_id IS NULL
UNION SELECT table_name, seq, 'user_id', id FROM edge_calls WHERE user_id IS NULL
UNION SELECT table_name, seq, 'question_id', id FROM edge_calls WHERE question_id IS NULL

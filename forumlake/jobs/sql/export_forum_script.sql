SELECT 'users' AS table_name, id, printf(
    $$INSERT INTO users (id, fname, lname) VALUES (%d, '%s', '%s');$$,
    id, replace(fname, $$'$$, $$''$$), replace(lname, $$'$$, $$''$$)
) AS statement FROM users
UNION ALL
SELECT 'questions', id, printf(
    $$INSERT INTO questions (id, title, body, author) VALUES (%d, '%s', '%s', %d);$$,
    id, replace(title, $$'$$, $$''$$), replace(body, $$'$$, $$''$$), author_id
) FROM questions
UNION ALL
SELECT 'question_followers', id, printf(
    'INSERT INTO question_followers (id, question_id, user_id) VALUES (%d, %d, %d);',
    id, question_id, user_id
) FROM question_followers
UNION ALL
SELECT 'replies', id, printf(
    $$INSERT INTO replies (id, body, parent, question, user) VALUES (%d, '%s', %s, %d, %d);$$,
    id, replace(body, $$'$$, $$''$$), coalesce(parent_id::TEXT, 'NULL'), question_id, user_id
) FROM replies
UNION ALL
SELECT 'question_likes', id, printf(
    'INSERT INTO question_likes (id, user_id, question_id) VALUES (%d, %d, %d);',
    id, user_id, question_id
) FROM question_likes

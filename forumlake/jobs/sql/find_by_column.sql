WITH all_rows AS (
    SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'questions' AS table_name, * FROM questions
    UNION ALL BY NAME SELECT 'question_followers' AS table_name, * FROM question_followers
    UNION ALL BY NAME SELECT 'replies' AS table_name, * FROM replies
    UNION ALL BY NAME SELECT 'question_likes' AS table_name, * FROM question_likes
), requests AS (
    SELECT DISTINCT table_name AS target, column_name, arg,
           TRY_CAST(regexp_extract(arg, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number
    FROM lookup_calls WHERE finder = 'find_by_column'
), matches AS (
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'id' AND id = number
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'fname' AND fname = arg
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'lname' AND lname = arg
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'title' AND title = arg
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'body' AND body = arg
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'author_id' AND author_id = number
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'parent_id' AND parent_id = number
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'question_id' AND question_id = number
    UNION ALL
    SELECT * FROM requests JOIN all_rows ON table_name = target
        AND column_name = 'user_id' AND user_id = number
)
SELECT table_name, column_name, arg,
       id, fname, lname, title, body, author_id, parent_id, question_id, user_id
FROM matches

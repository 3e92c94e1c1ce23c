WITH lines AS (
    SELECT DISTINCT *,
        CASE WHEN table_name IN ('users', 'question_followers', 'question_likes') THEN 2
             WHEN table_name = 'questions' THEN 3
             WHEN table_name = 'replies' THEN 4 END AS width,
        [TRY_CAST(regexp_extract(v, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) FOR v IN vals] AS numbers
    FROM import_rows
), inspected AS (
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_table'
        WHEN len(vals) IS DISTINCT FROM width THEN 'wrong_size'
        WHEN list_count(vals) + (table_name = 'replies' AND vals[2] IS NULL)::INT < width
            THEN 'null_value'
        WHEN table_name IN ('question_followers', 'question_likes') AND list_count(numbers) < 2
            THEN 'not_integer'
        WHEN table_name = 'replies' AND list_count(numbers[2:]) < list_count(vals[2:])
            THEN 'not_integer'
    END AS own_fault
    FROM lines
), first_names AS (
    SELECT vals[1] AS fname FROM inspected WHERE table_name = 'users'
    QUALIFY count(own_fault) OVER (PARTITION BY batch_no) = 0
), checked AS (
    SELECT *, coalesce(own_fault, CASE
        WHEN table_name = 'questions' AND vals[3] NOT IN (SELECT fname FROM first_names)
            THEN 'unknown_author'
    END) AS fault
    FROM inspected
), accepted AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY seq) AS id
    FROM (SELECT * FROM checked QUALIFY count(fault) OVER (PARTITION BY batch_no, table_name) = 0)
), new_users AS (
    SELECT table_name, id, vals[1] AS fname, vals[2] AS lname
    FROM accepted WHERE table_name = 'users'
)
SELECT table_name, id, fname, lname, title, body, author_id, parent_id, question_id, user_id
FROM (
    SELECT * FROM new_users
    UNION ALL BY NAME
    SELECT table_name, id, vals[1] AS title, vals[2] AS body,
           (SELECT min(u.id) FROM new_users u WHERE u.fname = vals[3]) AS author_id
    FROM accepted WHERE table_name = 'questions'
    UNION ALL BY NAME
    SELECT table_name, id, numbers[1] AS question_id, numbers[2] AS user_id
    FROM accepted WHERE table_name = 'question_followers'
    UNION ALL BY NAME
    SELECT table_name, id, vals[1] AS body, numbers[2] AS parent_id, numbers[3] AS question_id,
           numbers[4] AS user_id
    FROM accepted WHERE table_name = 'replies'
    UNION ALL BY NAME
    SELECT table_name, id, numbers[1] AS user_id, numbers[2] AS question_id
    FROM accepted WHERE table_name = 'question_likes'
)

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
)
SELECT batch_no, table_name, count(*) AS num_rows, count(fault) AS num_bad_rows,
       count(fault) = 0 AS accepted, min(seq) FILTER (fault IS NOT NULL) AS first_bad_seq,
       arg_min(fault, seq) FILTER (fault IS NOT NULL) AS reason
FROM checked GROUP BY batch_no, table_name

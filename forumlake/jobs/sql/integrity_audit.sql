WITH audit (rule, table_name, column_name, num_rows, num_violations, first_id) AS (
    SELECT 'foreign_key', 'questions', 'author_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, author_id NOT IN (SELECT id FROM users) AS bad FROM questions)
    UNION ALL
    SELECT 'foreign_key', 'replies', 'parent_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, parent_id NOT IN (SELECT id FROM replies) AND parent_id IS NOT NULL AS bad
          FROM replies)
    UNION ALL
    SELECT 'foreign_key', 'question_followers', 'user_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, user_id NOT IN (SELECT id FROM users) AS bad FROM question_followers)
    UNION ALL
    SELECT 'foreign_key', 'question_followers', 'question_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, question_id NOT IN (SELECT id FROM questions) AS bad FROM question_followers)
    UNION ALL
    SELECT 'foreign_key', 'replies', 'user_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, user_id NOT IN (SELECT id FROM users) AS bad FROM replies)
    UNION ALL
    SELECT 'foreign_key', 'replies', 'question_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, question_id NOT IN (SELECT id FROM questions) AS bad FROM replies)
    UNION ALL
    SELECT 'foreign_key', 'question_likes', 'user_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, user_id NOT IN (SELECT id FROM users) AS bad FROM question_likes)
    UNION ALL
    SELECT 'foreign_key', 'question_likes', 'question_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, question_id NOT IN (SELECT id FROM questions) AS bad FROM question_likes)
    UNION ALL
    SELECT 'length', 'users', 'fname',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, length(fname) > 255 AS bad FROM users)
    UNION ALL
    SELECT 'length', 'users', 'lname',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, length(lname) > 255 AS bad FROM users)
    UNION ALL
    SELECT 'length', 'questions', 'title',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, length(title) > 255 AS bad FROM questions)
    UNION ALL
    SELECT 'length', 'questions', 'body',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, length(body) > 1023 AS bad FROM questions)
    UNION ALL
    SELECT 'length', 'replies', 'body',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT id, length(body) > 1023 AS bad FROM replies)
    UNION ALL
    SELECT 'same_question', 'replies', 'parent_id',
           count(*), count(*) FILTER (bad), min(id) FILTER (bad)
    FROM (SELECT r.id, p.question_id <> r.question_id AS bad
          FROM replies r LEFT JOIN replies p ON p.id = r.parent_id)
)
SELECT * FROM audit

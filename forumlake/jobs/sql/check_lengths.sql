WITH texts (table_name, column_name, width, id, num_chars) AS (
    SELECT 'users', 'fname', 255, id, length(fname) FROM users
    UNION ALL SELECT 'users', 'lname', 255, id, length(lname) FROM users
    UNION ALL SELECT 'questions', 'title', 255, id, length(title) FROM questions
    UNION ALL SELECT 'questions', 'body', 1023, id, length(body) FROM questions
    UNION ALL SELECT 'replies', 'body', 1023, id, length(body) FROM replies
)
SELECT table_name, column_name, id, num_chars FROM texts WHERE num_chars > width

WITH calls AS (
    SELECT DISTINCT * FROM user_saves
    WHERE fname IS NOT NULL AND lname IS NOT NULL
), created AS (
    SELECT NULL AS seq, id, fname, lname FROM users
    UNION ALL
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq),
           fname, lname
    FROM calls WHERE id IS NULL
), versions AS (
    SELECT * FROM created
    UNION ALL
    SELECT c.seq, c.id, c.fname, c.lname
    FROM calls c JOIN created r ON r.id = c.id AND (r.seq IS NULL OR r.seq < c.seq)
)
SELECT id, fname, lname FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq IS NULL, seq DESC) = 1

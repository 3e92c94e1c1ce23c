WITH RECURSIVE answered AS (
    SELECT r.user_id AS a, p.user_id AS b FROM replies r JOIN replies p ON p.id = r.parent_id
    WHERE r.user_id IN (SELECT id FROM users) AND p.user_id IN (SELECT id FROM users)
), links AS (
    SELECT a, b FROM answered UNION SELECT b, a FROM answered
), lowest (user_id, group_id) USING KEY (user_id) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT links.b, min(changed.group_id)
    FROM lowest changed
    JOIN links ON links.a = changed.user_id
    JOIN recurring.lowest known ON known.user_id = links.b
    WHERE changed.group_id < known.group_id
    GROUP BY links.b
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest

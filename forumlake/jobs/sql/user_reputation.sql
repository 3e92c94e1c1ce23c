WITH RECURSIVE weights AS (
    SELECT l.user_id AS source, q.author_id AS target, count(DISTINCT q.id) AS weight
    FROM question_likes l JOIN questions q ON q.id = l.question_id
    WHERE l.user_id <> q.author_id
      AND l.user_id IN (SELECT id FROM users) AND q.author_id IN (SELECT id FROM users)
    GROUP BY source, target
), shares AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share FROM weights
), scores (iteration, user_id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM users
    UNION ALL
    SELECT s.iteration + 1, s.user_id,
           0.85 * coalesce(received.amount, 0) + (0.15 + 0.85 * (
               SELECT coalesce(sum(score), 0) FROM scores
               WHERE user_id NOT IN (SELECT source FROM shares)
           )) / (SELECT count(*) FROM users)
    FROM scores s
    LEFT JOIN (
        SELECT target, sum(score * share) AS amount
        FROM scores JOIN shares ON source = user_id GROUP BY target
    ) received ON received.target = s.user_id
    WHERE s.iteration < 20
)
SELECT user_id, score FROM scores WHERE iteration = 20

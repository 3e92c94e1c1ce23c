WITH RECURSIVE liked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT DISTINCT user_id, question_id FROM question_likes
        WHERE user_id IN (SELECT id FROM users)
    )
    QUALIFY size >= 10
), rings AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS num_shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM liked a JOIN liked b ON b.question_id = a.question_id AND a.user_id < b.user_id
    GROUP BY a.user_id, a.size, b.user_id, b.size
    HAVING similarity >= 0.8
), links AS (
    SELECT user_a, user_b FROM rings UNION ALL SELECT user_b, user_a FROM rings
), reached AS (
    SELECT user_a AS start_id, user_b AS member_id FROM links
    UNION
    SELECT start_id, user_b FROM reached JOIN links ON user_a = member_id
), evidence AS (
    SELECT u.id AS user_id, count(*) AS num_likes,
           count(*) - count(DISTINCT l.question_id) AS num_repeats,
           count(*) FILTER (q.author_id = u.id) AS num_self_likes,
           (SELECT count(*) FROM reached WHERE start_id = u.id AND member_id <> u.id)
               AS num_ring_partners
    FROM users u
    JOIN question_likes l ON l.user_id = u.id
    LEFT JOIN questions q ON q.id = l.question_id
    GROUP BY u.id
)
SELECT *, num_repeats / (num_likes + 10) AS repeat_score,
       num_self_likes / (num_likes + 10) AS self_score,
       num_ring_partners / (num_ring_partners + 1) AS ring_score,
       1 - (1 - repeat_score) * (1 - self_score) * (1 - ring_score) AS score,
       CASE greatest(repeat_score, self_score, ring_score)
            WHEN 0 THEN NULL WHEN repeat_score THEN 'repeat' WHEN self_score THEN 'self'
            ELSE 'ring' END AS main_signal
FROM evidence

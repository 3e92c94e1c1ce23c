WITH liked AS (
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
)
SELECT * FROM rings

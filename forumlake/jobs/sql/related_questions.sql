WITH likers AS (
    SELECT *, count(*) OVER (PARTITION BY question_id) AS size
    FROM (
        SELECT DISTINCT question_id, user_id FROM question_likes
        WHERE user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions)
    )
), pairs AS (
    SELECT a.question_id, b.question_id AS related_id, count(*) AS num_shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM likers a JOIN likers b ON b.user_id = a.user_id AND b.question_id <> a.question_id
    GROUP BY a.question_id, a.size, b.question_id, b.size
    HAVING count(*) >= 2
)
SELECT question_id, (row_number() OVER best_first)::INT AS place, related_id, num_shared, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY question_id ORDER BY similarity DESC, related_id)
QUALIFY place <= 5

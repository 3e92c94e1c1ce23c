WITH follows AS (
    SELECT DISTINCT user_id, question_id FROM question_followers
    WHERE user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions)
)
SELECT f.user_id, row_number() OVER (PARTITION BY f.user_id ORDER BY r.id DESC)::INT AS place,
       r.id AS reply_id, r.question_id, r.user_id AS replier_id
FROM follows f JOIN replies r ON r.question_id = f.question_id AND r.user_id <> f.user_id
QUALIFY place <= 10

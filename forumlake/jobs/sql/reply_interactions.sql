WITH addressed AS (
    SELECT r.user_id AS from_user_id, r.question_id,
           CASE WHEN r.parent_id IS NULL THEN q.author_id ELSE p.user_id END AS to_user_id
    FROM replies r
    LEFT JOIN replies p ON p.id = r.parent_id
    LEFT JOIN questions q ON q.id = r.question_id
), pairs AS (
    SELECT from_user_id, to_user_id, count(*) AS num_replies,
           count(DISTINCT question_id) AS num_questions
    FROM addressed
    WHERE from_user_id <> to_user_id
      AND from_user_id IN (SELECT id FROM users) AND to_user_id IN (SELECT id FROM users)
    GROUP BY from_user_id, to_user_id
)
SELECT p.*, coalesce(back.num_replies, 0) AS num_replies_back
FROM pairs p
LEFT JOIN pairs back ON back.from_user_id = p.to_user_id AND back.to_user_id = p.from_user_id

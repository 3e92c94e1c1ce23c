WITH due AS (
    SELECT r.id AS reply_id, 'question' AS reason, q.author_id AS recipient_id, r.question_id,
           r.user_id
    FROM replies r JOIN questions q ON q.id = r.question_id
    UNION ALL
    SELECT r.id, 'parent', p.user_id, r.question_id, r.user_id
    FROM replies r JOIN replies p ON p.id = r.parent_id
)
SELECT reply_id, reason, recipient_id, question_id FROM due
WHERE recipient_id <> user_id AND recipient_id IN (SELECT id FROM users)

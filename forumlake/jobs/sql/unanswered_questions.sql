SELECT q.id AS question_id, q.title, q.author_id,
       (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_own_replies,
       (SELECT count(DISTINCT u.id) FROM question_followers f JOIN users u ON u.id = f.user_id
        WHERE f.question_id = q.id AND u.id <> q.author_id) AS num_waiting
FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id AND r.user_id <> q.author_id)

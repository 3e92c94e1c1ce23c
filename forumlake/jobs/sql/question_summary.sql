WITH likes AS (SELECT * FROM question_likes WHERE user_id IN (SELECT id FROM users)),
     follows AS (SELECT * FROM question_followers WHERE user_id IN (SELECT id FROM users))
SELECT q.id AS question_id, q.title, q.author_id, u.fname AS author_fname, u.lname AS author_lname,
       (SELECT count(*) FROM likes l WHERE l.question_id = q.id) AS num_likes,
       (SELECT count(DISTINCT user_id) FROM likes l WHERE l.question_id = q.id) AS num_likers,
       (SELECT count(*) FROM follows f WHERE f.question_id = q.id) AS num_followers,
       (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_replies,
       (SELECT count(*) FROM replies r
        WHERE r.question_id = q.id AND r.parent_id IS NULL) AS num_root_replies,
       (SELECT max(r.id) FROM replies r WHERE r.question_id = q.id) AS last_reply_id
FROM questions q LEFT JOIN users u ON u.id = q.author_id

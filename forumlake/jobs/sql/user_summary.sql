SELECT u.id AS user_id, u.fname, u.lname,
       (SELECT count(*) FROM questions q WHERE q.author_id = u.id) AS num_questions,
       (SELECT count(*) FROM replies r WHERE r.user_id = u.id) AS num_replies,
       (SELECT count(*) FROM question_followers f JOIN questions q ON q.id = f.question_id
        WHERE f.user_id = u.id) AS num_followed,
       (SELECT count(*) FROM question_likes l JOIN questions q ON q.id = l.question_id
        WHERE l.user_id = u.id) AS num_liked,
       (SELECT count(*) / nullif(count(DISTINCT question_id), 0) FROM question_likes l
        WHERE l.user_id = u.id) AS average_karma
FROM users u

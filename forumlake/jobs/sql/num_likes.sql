SELECT q.id AS question_id, count(u.id) AS num_likes
FROM questions q
LEFT JOIN question_likes l ON l.question_id = q.id
LEFT JOIN users u ON u.id = l.user_id
GROUP BY q.id

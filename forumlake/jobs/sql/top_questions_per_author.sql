SELECT q.author_id,
       row_number() OVER (PARTITION BY q.author_id ORDER BY count(*) DESC, q.id)::INT AS place,
       q.id AS question_id, q.title, count(*) AS num_likes
FROM questions q
JOIN users u ON u.id = q.author_id
JOIN question_likes l ON l.question_id = q.id
GROUP BY q.author_id, q.id, q.title
QUALIFY place <= 3

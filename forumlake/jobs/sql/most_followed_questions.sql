SELECT row_number() OVER (ORDER BY count(*) DESC, q.id)::INT AS place,
       q.id, q.title, q.body, q.author_id, count(*) AS num_followers
FROM questions q JOIN question_followers e ON e.question_id = q.id
GROUP BY q.id, q.title, q.body, q.author_id
ORDER BY place LIMIT 10

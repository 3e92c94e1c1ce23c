SELECT row_number() OVER (ORDER BY count(*) DESC, q.id)::INT AS place,
       q.id AS question_id, q.title, count(*) AS num_followers
FROM questions q JOIN question_followers f ON f.question_id = q.id
GROUP BY q.id, q.title
ORDER BY place LIMIT 10

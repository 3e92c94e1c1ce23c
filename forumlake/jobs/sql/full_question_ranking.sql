WITH counts AS (
    SELECT q.id AS question_id,
           (SELECT count(*) FROM question_likes l WHERE l.question_id = q.id) AS num_likes,
           (SELECT count(*) FROM question_followers f WHERE f.question_id = q.id) AS num_followers
    FROM questions q
)
SELECT question_id, num_likes,
       CASE WHEN num_likes > 0
            THEN row_number() OVER (ORDER BY num_likes DESC, question_id) END AS like_place,
       num_followers,
       CASE WHEN num_followers > 0
            THEN row_number() OVER (ORDER BY num_followers DESC, question_id) END AS follow_place
FROM counts WHERE num_likes + num_followers > 0

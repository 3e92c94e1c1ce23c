WITH words AS (
    SELECT id, unnest(regexp_extract_all(
        translate(title || ' ' || body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\pL\pM\pN]+'
    )) AS word
    FROM questions
)
SELECT word, count(DISTINCT id) AS num_questions,
       ln(1 + ((SELECT count(*) FROM questions) - num_questions + 0.5) / (num_questions + 0.5))
           AS weight
FROM words GROUP BY word

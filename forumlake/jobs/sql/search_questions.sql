WITH words AS (
    SELECT is_search, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\pM\pN]+'
    )) AS word
    FROM (
        SELECT false AS is_search, id, title || ' ' || body AS text FROM questions
        UNION SELECT true, seq, title FROM question_saves WHERE id IS NULL
    )
), postings AS (
    SELECT id AS question_id, word, count(*) AS f,
           sum(count(*)) OVER (PARTITION BY id) AS len, count(*) OVER (PARTITION BY word) AS n
    FROM words WHERE NOT is_search GROUP BY id, word
), forum AS (
    SELECT count(*) AS size, (SELECT sum(f) FROM postings) / count(*) AS mean_len FROM questions
), scores AS (
    SELECT seq, question_id, sum(
        ln(1 + (size - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_len))
    ) AS score
    FROM (SELECT DISTINCT id AS seq, word FROM words WHERE is_search)
    JOIN postings USING (word), forum
    GROUP BY seq, question_id
)
SELECT seq,
       row_number() OVER (PARTITION BY seq ORDER BY round(score, 6) DESC, question_id)::INT AS place,
       question_id, score
FROM scores QUALIFY place <= 5

WITH lines AS (
    SELECT *,
        TRY_CAST(regexp_extract(id_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(parent_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS parent_id,
        TRY_CAST(regexp_extract(question_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS question_id,
        TRY_CAST(regexp_extract(user_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
        (id IS NULL AND id_text IS NOT NULL)
        OR (parent_id IS NULL AND parent_text IS NOT NULL)
        OR (question_id IS NULL AND question_text IS NOT NULL)
        OR (user_id IS NULL AND user_text IS NOT NULL) AS unreadable
    FROM raw_replies
)
SELECT seq, id, body, parent_id, question_id, user_id, unreadable FROM lines

SELECT * FROM replies
WHERE question_id IN (
    SELECT question_id FROM lookup_calls WHERE finder = 'find_replies_by_question'
)

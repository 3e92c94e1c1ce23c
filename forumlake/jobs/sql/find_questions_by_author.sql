SELECT * FROM questions
WHERE author_id IN (SELECT user_id FROM lookup_calls WHERE finder = 'find_questions_by_author')

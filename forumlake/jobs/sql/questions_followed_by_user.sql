SELECT e.user_id, q.*
FROM question_followers e JOIN questions q ON q.id = e.question_id
WHERE e.user_id IN (SELECT user_id FROM lookup_calls WHERE finder = 'questions_followed_by_user')

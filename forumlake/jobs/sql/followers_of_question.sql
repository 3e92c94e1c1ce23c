SELECT e.question_id, u.*
FROM question_followers e JOIN users u ON u.id = e.user_id
WHERE e.question_id IN (SELECT question_id FROM lookup_calls WHERE finder = 'followers_of_question')

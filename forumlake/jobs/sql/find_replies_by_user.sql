SELECT * FROM replies
WHERE user_id IN (SELECT user_id FROM lookup_calls WHERE finder = 'find_replies_by_user')

SELECT id, body, parent_id, question_id, user_id FROM replies

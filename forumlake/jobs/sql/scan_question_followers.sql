SELECT id, question_id, user_id FROM question_followers

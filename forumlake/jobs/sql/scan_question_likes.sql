SELECT id, user_id, question_id FROM question_likes

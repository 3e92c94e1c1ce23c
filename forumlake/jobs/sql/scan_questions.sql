SELECT id, title, body, author_id FROM questions

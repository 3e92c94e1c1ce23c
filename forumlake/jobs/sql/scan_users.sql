SELECT id, fname, lname FROM users

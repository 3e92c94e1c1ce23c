SELECT u.* FROM users u
WHERE EXISTS (
    SELECT 1 FROM lookup_calls c
    WHERE c.finder = 'find_users_by_name' AND c.fname = u.fname AND c.lname = u.lname
)

-- Subscribers whose name or email fails the subscription form.
SELECT user_id, 'name' AS reason FROM subscribers WHERE name IS NULL OR trim(name) = ''
UNION ALL
SELECT user_id, 'email' FROM subscribers
WHERE email IS NULL OR trim(email) = '' OR NOT contains(trim(email), '@') OR NOT contains(trim(email), '.')

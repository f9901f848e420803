-- The unsent outbox with recipients, oldest first.
SELECT n.notification_id, n.user_id, u.name, u.email, n.message, n.created_at,
       row_number() OVER (ORDER BY n.sent_at ASC NULLS FIRST, n.created_at, n.notification_id) AS position
FROM notifications n JOIN subscribers u ON n.user_id = u.user_id
WHERE NOT n.is_sent

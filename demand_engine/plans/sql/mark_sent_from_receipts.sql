-- Outbox rows flagged as sent from delivered receipts.
WITH d AS (SELECT notification_id, min(received_at) AS at FROM delivery_receipts
           WHERE lower(trim(status)) = 'delivered' GROUP BY notification_id)
SELECT n.notification_id, n.user_id, n.rule_id, n.is_sent OR d.at IS NOT NULL AS is_sent,
       CASE WHEN d.at IS NOT NULL AND (NOT n.is_sent OR n.sent_at IS NULL) THEN d.at ELSE n.sent_at END AS sent_at,
       d.at IS NOT NULL AND NOT n.is_sent AS newly_sent
FROM notifications n LEFT JOIN d ON n.notification_id = d.notification_id

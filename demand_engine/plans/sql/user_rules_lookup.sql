-- Active rules of the users matching every subscriber email on file.
WITH e AS (SELECT DISTINCT email FROM subscribers WHERE email IS NOT NULL)
SELECT e.email, u.user_id, r.rule_id, r.center_id, r.meal_id, r.threshold_type, r.threshold_value
FROM e JOIN subscribers u ON u.email = e.email
JOIN alert_rules r ON r.user_id = u.user_id AND r.is_active

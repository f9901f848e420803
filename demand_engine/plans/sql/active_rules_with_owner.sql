-- Active rules with their owner's name and email.
SELECT r.rule_id, r.user_id, u.name, u.email, r.center_id, r.meal_id, r.threshold_type, r.threshold_value
FROM alert_rules r JOIN subscribers u ON r.user_id = u.user_id
WHERE r.is_active

-- Members whose latest subscription change on or before :end_date is active (code not 2),
-- with the instant of that change and their e-mail.
WITH latest AS (
  SELECT internal_user_id, max(subscription_changed_at) AS changed_at
  FROM subscription_events
  WHERE CAST(subscription_changed_at AS DATE) <= :end_date
  GROUP BY internal_user_id
)
SELECT DISTINCT l.internal_user_id, l.changed_at, m.email
FROM latest l
JOIN subscription_events e
  ON e.internal_user_id = l.internal_user_id AND e.subscription_changed_at = l.changed_at
JOIN members m ON m.internal_user_id = l.internal_user_id
WHERE e.change_type IS NOT NULL AND e.change_type <> 2

WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS device, nullif(user_id, '') AS account FROM app_events WHERE user_pseudo_id <> ''
), reach AS (
    SELECT device, device AS other FROM links
    UNION
    SELECT reach.device, onward.device
    FROM reach JOIN links via ON via.device = reach.other JOIN links onward ON onward.account = via.account
)
SELECT reach.device AS user_pseudo_id, min(other) AS identity_id, count(DISTINCT other) AS device_cnt,
       count(DISTINCT account) AS account_cnt, min(account) AS first_user_id
FROM reach JOIN links ON links.device = other
GROUP BY reach.device

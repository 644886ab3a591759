-- uses: site_order_snapshot, site_line_gmv, behavior_events_daily, device_identity_graph
WITH accounts AS (
    SELECT DISTINCT user_id AS account, identity_id FROM app_events JOIN device_identity_graph USING (user_pseudo_id)
), touches AS (
    SELECT DISTINCT identity_id, user_pseudo_id, event_time, campaign
    FROM behavior_events_daily JOIN device_identity_graph USING (user_pseudo_id)
    WHERE campaign <> '' AND event_time > TIMESTAMP '1970-01-01'
), gmv AS (
    SELECT order_no, sum(tot_gmv) AS total FROM site_line_gmv JOIN order_lines USING (item_no) GROUP BY order_no
)
SELECT order_no, user_id, a.identity_id, coalesce(total, 0)::DECIMAL(28, 4) AS tot_gmv, count(campaign) AS touch_cnt,
       first(campaign ORDER BY event_time, campaign) AS first_campaign, min(event_time) AS first_touch_time,
       last(campaign ORDER BY event_time, campaign) AS last_campaign, max(event_time) AS last_touch_time
FROM site_order_snapshot
LEFT JOIN gmv USING (order_no)
LEFT JOIN accounts a ON account = user_id::VARCHAR
LEFT JOIN touches t ON t.identity_id = a.identity_id AND event_time <= create_time
WHERE pay_time IS NOT NULL
GROUP BY ALL

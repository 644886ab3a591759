WITH gaps AS (
    SELECT user_pseudo_id, event_timestamp, event_name,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS idle
    FROM app_events
    WHERE user_pseudo_id <> '' AND event_timestamp > 0
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM gaps
)
SELECT user_pseudo_id,
       make_timestamp(min(event_timestamp)) AS start_time,
       make_timestamp(max(event_timestamp)) AS end_time,
       count(*) AS event_cnt,
       count(*) FILTER (event_name = 'purchase') AS purchase_cnt
FROM numbered
GROUP BY user_pseudo_id, visit

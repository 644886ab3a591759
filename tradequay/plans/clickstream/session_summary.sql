WITH distinct_events AS (
    SELECT user_pseudo_id, event_timestamp, event_name,
           list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS sess_id,
           max(list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'])) AS engaged,
           max(event_value_in_usd) AS usd
    FROM app_events
    WHERE user_pseudo_id <> '' AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT user_pseudo_id, sess_id,
       count(*) AS event_cnt,
       make_timestamp(min(event_timestamp)) AS start_time,
       make_timestamp(max(event_timestamp)) AS end_time,
       first(event_name ORDER BY event_timestamp, event_name) AS first_event,
       last(event_name ORDER BY event_timestamp, event_name) AS last_event,
       coalesce(sum(engaged), 0)::BIGINT AS engage_time_ms,
       count(*) FILTER (event_name = 'purchase') AS purchase_cnt,
       coalesce(sum(usd) FILTER (event_name = 'purchase'), 0) AS purchase_usd
FROM distinct_events
WHERE sess_id IS NOT NULL
GROUP BY user_pseudo_id, sess_id

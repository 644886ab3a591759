SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
       coalesce(platform, 'UNKNOWN') AS platform,
       count(*) AS event_cnt,
       count(*) FILTER (event_name IN ('page_view', 'screen_view')) AS view_cnt,
       count(*) FILTER (event_name = 'purchase') AS purchase_cnt,
       coalesce(sum(event_value_in_usd) FILTER (event_name = 'purchase'), 0) AS purchase_usd
FROM app_events
WHERE event_timestamp > 0
GROUP BY 1, 2

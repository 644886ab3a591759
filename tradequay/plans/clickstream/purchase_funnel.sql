WITH devices AS (
    SELECT first(traffic_source.source ORDER BY event_timestamp, traffic_source.source)
               FILTER (traffic_source.source IS NOT NULL) AS source,
           list({'name': event_name, 'time': event_timestamp}) AS history
    FROM app_events
    WHERE user_pseudo_id <> '' AND event_timestamp IS NOT NULL
    GROUP BY user_pseudo_id
),
viewed AS (SELECT *, list_min([e.time FOR e IN history IF e.name = 'view_item']) AS t1 FROM devices),
carted AS (SELECT *, list_min([e.time FOR e IN history IF e.name = 'add_to_cart' AND e.time > t1]) AS t2 FROM viewed),
due AS (SELECT *, list_min([e.time FOR e IN history IF e.name = 'begin_checkout' AND e.time > t2]) AS t3 FROM carted),
bought AS (SELECT *, list_min([e.time FOR e IN history IF e.name = 'purchase' AND e.time > t3]) AS t4 FROM due)
SELECT coalesce(source, '未知') AS trfc_src_nm, count(*) AS device_cnt,
       count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out, count(t4) AS purchased
FROM bought
GROUP BY 1

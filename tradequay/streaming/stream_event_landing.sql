SELECT event_date AS ds,
       count(*) FILTER (usable) AS landed_cnt,
       count(*) FILTER (usable IS NOT TRUE) AS rejected_cnt,
       count(DISTINCT (user_pseudo_id, sess_id)) FILTER (usable AND sess_id IS NOT NULL) AS session_cnt
FROM (
    SELECT *, event_timestamp > 0 AND event_name <> '' AND user_pseudo_id <> '' AS usable,
           list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS sess_id
    FROM app_events
)
GROUP BY event_date

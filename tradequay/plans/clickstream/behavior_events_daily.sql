SELECT event_date AS ds,
       date_trunc('second', make_timestamp(coalesce(event_timestamp, 0))) AS event_time,
       hour(event_time) AS event_hour,
       coalesce(event_name, '') AS event_name,
       coalesce(user_pseudo_id, '') AS user_pseudo_id,
       list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS sess_id,
       list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_number']) AS sess_seq_no,
       list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec']) AS engage_time_ms,
       coalesce(
           try_cast(regexp_extract(
               list_any_value([p.value.string_value FOR p IN event_params IF p.key = 'session_engaged']),
               '^[0-9]{1,18}$') AS BIGINT),
           list_any_value([p.value.int_value FOR p IN event_params IF p.key = 'session_engaged'])) AS is_sess_engaged,
       coalesce(list_any_value([p.value.string_value FOR p IN event_params IF p.key = 'page_title']),
                list_any_value([p.value.string_value FOR p IN event_params IF p.key = 'firebase_screen'])) AS view_nm,
       list_any_value([p.value.string_value FOR p IN event_params IF p.key = 'page_location']) AS view_url,
       list_any_value([p.value.string_value FOR p IN event_params IF p.key = 'campaign']) AS campaign,
       coalesce(list_any_value([p.value.string_value FOR p IN user_properties IF p.key = 'user_id']),
                list_any_value([p.value.int_value FOR p IN user_properties IF p.key = 'user_id'])::VARCHAR)
           AS attr_usr_id,
       date_trunc('second', make_timestamp(
           list_any_value([p.value.set_timestamp_micros FOR p IN user_properties IF p.key = 'user_id'])))
           AS attr_usr_id_set_time,
       device.category AS dev_ctgy,
       geo.country AS geo_cntry,
       app_info.version AS app_ver,
       traffic_source.source AS trfc_src_nm,
       privacy_info.ads_storage AS ads_stor_cd
FROM app_events

SELECT id AS wh_id,
       name AS wh_nm,
       if(status = '0', 1, 0)::BIGINT AS wh_stat,
       if(status = '1', 1, 0)::BIGINT AS is_del,
       if(regexp_full_match(doc ->> 'capacity', '-?[0-9]{1,18}'), doc ->> 'capacity', '0')::BIGINT AS capacity,
       if(regexp_full_match(doc ->> 'capacity_use', '-?[0-9]{1,18}'), doc ->> 'capacity_use', '0')::BIGINT
           AS capacity_use,
       update_time AS upd_time
FROM (SELECT *, try_cast(attrs AS JSON) AS doc FROM ref_rows WHERE kind = 'warehouse')

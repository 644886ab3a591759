SELECT id AS line_cfg_id,
       code AS line_id,
       (SELECT max(name) FROM ref_rows r WHERE r.kind = 'route' AND r.code = t.code) AS line_nm,
       (SELECT name FROM ref_rows c WHERE c.kind = 'country' AND c.id = t.parent_id) AS cntry_nm,
       if(status = '1', 1, 0)::BIGINT AS is_line_on,
       coalesce(try_cast(doc ->> 'weight_min' AS DECIMAL(18, 4)), 0) AS weight_min,
       coalesce(try_cast(doc ->> 'weight_max' AS DECIMAL(18, 4)), 0) AS weight_max,
       coalesce(try_cast(doc ->> 'fee_first' AS DECIMAL(18, 4)), 0) AS fee_first,
       coalesce(try_cast(doc ->> 'fee_continue' AS DECIMAL(18, 4)), 0) AS fee_continue,
       if(trim(doc ->> 'declare_mode', ' ') <> '', doc ->> 'declare_mode', '[]') AS declare_mode,
       if(trim(doc ->> 'independent_config', ' ') <> '', doc ->> 'independent_config', '{}') AS independent_config
FROM (SELECT *, try_cast(attrs AS JSON) AS doc FROM ref_rows WHERE kind = 'route_tariff') t

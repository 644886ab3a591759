SELECT id,
       kind,
       coalesce(name, '未知') AS nm,
       coalesce(code, '未知') AS cd,
       if(trim(attrs, ' ') <> '', attrs, '{}') AS cfg_json,
       CASE WHEN kind IN ('pay_channel', 'currency_config') THEN if(status = '0', 1, 0)
            ELSE if(regexp_full_match(status, '[0-9]{1,18}'), status, '-1')::BIGINT END AS stat,
       update_time
FROM ref_rows
WHERE kind IN ('supplier_shop', 'pallet', 'price_template', 'pay_channel', 'currency_config', 'member_level',
               'agent_level', 'message_config', 'fulfilment_service')

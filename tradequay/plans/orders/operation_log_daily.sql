SELECT id AS opt_id,
       coalesce(item_id, '-99') AS ord_line_no,
       coalesce(create_by, '未知') AS crt_usr,
       coalesce(op_type, '未知') AS op_type_cd,
       coalesce(nullif(regexp_extract(op_type, '[\x{4E00}-\x{9FA5}]+'), ''), '未知') AS op_type_cn,
       coalesce(company_id, -99) AS cmpny_id,
       create_time AS crt_time,
       strftime(create_time, '%Y%m%d') AS ds
FROM order_operations
WHERE create_time IS NOT NULL

SELECT item_id,
       count(*) AS op_cnt,
       last(label ORDER BY create_time, id) AS last_label,
       max(create_time) AS last_time,
       max(create_time) FILTER (label = '已支付') AS ord_pay_time,
       max(create_time) FILTER (label IN ('仓库已入库', '系统入库')) AS wh_stock_in_time,
       max(create_time) FILTER (label = '已寄送海外') AS snd_ovs_time,
       max(create_time) FILTER (label = '已收到货') AS rcv_time,
       max(create_time) FILTER (label = '订单退款') AS ord_ref_time
FROM (SELECT *, coalesce(nullif(regexp_extract(op_type, '[\x{4E00}-\x{9FA5}]+'), ''), '未知') AS label
      FROM order_operations)
WHERE create_time IS NOT NULL AND item_id <> ''
GROUP BY item_id

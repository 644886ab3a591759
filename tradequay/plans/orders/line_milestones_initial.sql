SELECT coalesce(item_id, '-99') AS ord_line_no,
       CASE label WHEN '系统入库' THEN '仓库已入库' WHEN '批量已发货' THEN '已发货' ELSE label END AS milestone,
       max(create_time) AS milestone_time
FROM (SELECT *, regexp_extract(op_type, '[\x{4E00}-\x{9FA5}]+') AS label FROM order_operations)
WHERE create_time < TIMESTAMP '2026-07-14' AND label <> ''
GROUP BY ALL

WITH children(relation, key) AS (
    SELECT 'order_lines.order_no', nullif(order_no, '-99') FROM order_lines
    UNION ALL SELECT 'order_lines.plugin_line_id', plugin_line_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'order_operations.item_id', nullif(item_id, '-99') FROM order_operations
    UNION ALL SELECT 'dropship_lines.order_id', order_id::VARCHAR FROM dropship_lines
    UNION ALL SELECT 'track_points.express_no', nullif(express_no, '-99') FROM track_points
    UNION ALL SELECT 'parcels.user_id', user_id::VARCHAR FROM parcels
), parents(relation, key, n) AS (
    SELECT 'order_lines.order_no', order_no, count(*) FROM site_orders GROUP BY ALL
    UNION ALL SELECT 'order_lines.plugin_line_id', id::VARCHAR, count(*) FROM dropship_lines GROUP BY ALL
    UNION ALL SELECT 'order_operations.item_id', item_no, count(*) FROM order_lines GROUP BY ALL
    UNION ALL SELECT 'dropship_lines.order_id', order_id::VARCHAR, count(*) FROM dropship_orders GROUP BY ALL
    UNION ALL SELECT 'track_points.express_no', express_no, count(*) FROM parcels GROUP BY ALL
    UNION ALL SELECT 'parcels.user_id', user_id::VARCHAR, count(*) FROM members GROUP BY ALL
), matches AS (
    SELECT relation, if(trim(key, ' ') <> '', coalesce(n, 0), -1) AS n
    FROM children LEFT JOIN parents USING (relation, key)
)
SELECT relation,
       count(n) AS child_rows,
       count(*) FILTER (n = -1) AS missing_rows,
       count(*) FILTER (n = 0) AS orphan_rows,
       count(*) FILTER (n = 1) AS single_rows,
       count(*) FILTER (n > 1) AS fanout_rows,
       coalesce(sum(n) FILTER (n > 0), 0)::BIGINT AS joined_rows
FROM unnest(['order_lines.order_no', 'order_lines.plugin_line_id', 'order_operations.item_id',
             'dropship_lines.order_id', 'track_points.express_no', 'parcels.user_id']) AS relations(relation)
LEFT JOIN matches USING (relation)
GROUP BY relation

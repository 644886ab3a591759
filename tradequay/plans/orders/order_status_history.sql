WITH changes AS (
    SELECT 'SITE' AS ord_src, order_no AS ord_no, change_id, coalesce(update_time, create_time) AS changed,
           coalesce(order_status, -1) AS ord_stat, coalesce(del_flag, 0) AS del_flag
    FROM site_orders
    UNION
    SELECT 'DROPSHIP', order_id::VARCHAR, change_id, coalesce(update_time, create_time), coalesce(status, -1),
           coalesce(del_flag, 0)
    FROM dropship_orders
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY ord_src, ord_no ORDER BY changed, change_id) AS place,
           place - row_number() OVER (PARTITION BY ord_src, ord_no, ord_stat, del_flag ORDER BY changed, change_id)
               AS island
    FROM changes
    WHERE changed IS NOT NULL
)
SELECT ord_src, ord_no, row_number() OVER versions AS version_no, ord_stat, del_flag, min(changed) AS valid_from,
       lead(min(changed)) OVER versions AS valid_to, (valid_to IS NULL)::BIGINT AS is_current, count(*) AS change_cnt
FROM islands
GROUP BY ord_src, ord_no, ord_stat, del_flag, island
WINDOW versions AS (PARTITION BY ord_src, ord_no ORDER BY min(place))

-- uses: stuck_parcels, site_line_snapshot, line_milestones_daily
WITH lines AS (
    SELECT package_no, item_no, order_no, abn_type_cd, goods_status, nums, wh_stock_in_time
    FROM stuck_parcels
    JOIN site_line_snapshot ON pkg_no = package_no
    LEFT JOIN line_milestones_daily ON ord_line_no = item_no
)
SELECT *,
       if(wh_stock_in_time IS NULL, NULL,
          (greatest(date_sub('second', wh_stock_in_time, TIMESTAMP '2026-07-14'), 0) + 432) // 864 * 0.01
       )::DECIMAL(18, 2) AS stock_days,
       CASE WHEN wh_stock_in_time IS NULL THEN 'NOT_IN'
            WHEN wh_stock_in_time = max(wh_stock_in_time) OVER (PARTITION BY package_no) THEN 'LAST_IN'
            ELSE 'IN' END AS stock_state_cd
FROM lines

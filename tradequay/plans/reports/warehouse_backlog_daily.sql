-- uses: line_milestones_daily, current_site_orders
WITH stays AS (
    SELECT coalesce(o.storage_no, -99) AS wh_id, coalesce(l.nums, 0) AS nums, wh_stock_in_time::DATE AS entered,
           list_min([t FOR t IN [snd_ovs_time, rcv_time, rtn_cmpl_time, ord_cxl_time] IF t >= wh_stock_in_time])::DATE
               AS gone
    FROM order_lines l
    JOIN line_milestones_daily m ON m.ord_line_no = l.item_no
    LEFT JOIN current_site_orders o ON o.order_no = l.order_no
    WHERE wh_stock_in_time IS NOT NULL
), calendar AS (
    SELECT wh_id, unnest(generate_series(min(entered), DATE '2026-07-13', INTERVAL 1 DAY))::DATE AS today
    FROM stays GROUP BY wh_id
), pairs AS (
    SELECT *, entered <= today AND (gone IS NULL OR today < gone) AS waits FROM calendar JOIN stays USING (wh_id)
)
SELECT wh_id, strftime(today, '%Y%m%d') AS ds,
       count(*) FILTER (entered = today) AS in_cnt,
       count(*) FILTER (gone = today) AS out_cnt,
       count(*) FILTER (waits) AS on_hand_cnt,
       coalesce(sum(nums) FILTER (waits), 0)::BIGINT AS on_hand_qty,
       (((200 * sum(today - entered) FILTER (waits) + on_hand_cnt) // (2 * on_hand_cnt))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS avg_age_days,
       max(today - entered) FILTER (waits) AS max_age_days
FROM pairs
GROUP BY wh_id, today

-- uses: site_order_changes
WITH merged AS (
    SELECT order_no, arg_max(COLUMNS(* EXCLUDE order_no), change_day)
    FROM site_order_changes
    WHERE change_day <= DATE '2026-07-13'
    GROUP BY order_no
), totals AS (
    SELECT order_no, sum(nums) AS units, count(DISTINCT coalesce(sku_id, '-99')) AS skus,
           sum(write_price * nums) AS amount, sum(discount_amount) AS discount
    FROM order_lines
    GROUP BY order_no
)
SELECT order_no, user_id, user_name, order_status, o.del_flag, pay_no, destination, order_currency, shop_nm, postage,
       create_time, pay_time, o.update_time,
       coalesce(units, 0)::BIGINT AS itm_cnt,
       coalesce(skus, 0) AS itm_sku_cnt,
       coalesce(amount, 0)::DECIMAL(18, 4) AS itm_ord_amt,
       coalesce(discount, 0)::DECIMAL(18, 4) AS itm_disc_amt
FROM merged o LEFT JOIN totals USING (order_no) LEFT JOIN members USING (user_id)

SELECT * REPLACE (coalesce(order_status, -1) AS order_status, coalesce(del_flag, 0) AS del_flag,
                  coalesce(postage, 0)::DECIMAL(18, 4) AS postage),
       try_cast(extend_field AS JSON) ->> 'shopName' AS shop_nm,
       coalesce(update_time, create_time)::DATE AS change_day
FROM site_orders
QUALIFY row_number() OVER (PARTITION BY order_no, change_day ORDER BY change_id DESC) = 1

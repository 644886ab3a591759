WITH picked AS (
    SELECT *, coalesce(update_time, create_time)::DATE AS change_day
    FROM dropship_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, change_day ORDER BY change_id DESC) = 1
), latest AS (
    SELECT change_id, p.package_no, try_cast(p.content AS JSON) -> 'incrementList' AS options
    FROM picked, unnest(packages) WITH ORDINALITY AS entries(p, n)
    QUALIFY row_number() OVER (
        PARTITION BY change_id ORDER BY p.create_time DESC NULLS LAST, p.package_no DESC NULLS LAST, n DESC) = 1
), changes AS (
    SELECT order_id, change_day, user_id,
           coalesce(status, -1) AS status,
           coalesce(order_type, -1) AS order_type,
           coalesce(del_flag, 0) AS del_flag,
           pay_no, outer_shop_id, outer_currency, country,
           coalesce(purchase_amount, 0) AS purchase_amount,
           coalesce(len(packages), 0) AS pkg_cnt,
           (SELECT string_agg(p.package_no, ',' ORDER BY p.package_no) FROM unnest(packages) AS entries(p))
               AS pkg_no_list,
           package_no AS pkg_latest_no,
           CASE WHEN json_contains(options, '"10"') THEN '极简包装' WHEN json_contains(options, '"11"') THEN '纸箱包装'
                ELSE '未知包装' END AS pkg_wrap_cd,
           create_time, pay_time, update_time
    FROM picked LEFT JOIN latest USING (change_id)
)
SELECT order_id, arg_max(COLUMNS(* EXCLUDE (order_id, change_day)), change_day)
FROM changes
WHERE change_day <= DATE '2026-07-13'
GROUP BY order_id

-- uses: current_site_orders
WITH best_link AS (
    SELECT item_no, k.bd_user_name
    FROM order_lines, unnest(links) WITH ORDINALITY AS entries(k, n)
    QUALIFY row_number() OVER (
        PARTITION BY item_no ORDER BY k.src NULLS LAST, k.update_time DESC NULLS LAST, n DESC) = 1
)
SELECT item_no, order_no, user_id, user_name, w.name AS wh_nm,
       if(regexp_full_match(goods_id, '[0-9]{1,18}'), goods_id, '-99')::BIGINT AS item_id,
       if(regexp_full_match(sku_id, '[0-9]{1,18}'), sku_id, '-99')::BIGINT AS sku_id,
       coalesce(goods_status, -1) AS goods_status,
       coalesce(nums, 0) AS nums,
       coalesce(write_price, 0)::DECIMAL(18, 4) AS pur_prc,
       coalesce(try_cast(try_cast(l.extend_field AS JSON) ->> 'preferredAmount' AS DECIMAL(18, 4)), 0)
           AS inner_sales_prc,
       package_nos[-1] AS pkg_no,
       plugin_line_id,
       if(trim(bd_user_name, ' ') <> '', bd_user_name, managers[1]) AS bd_usr_nm
FROM order_lines l
LEFT JOIN best_link USING (item_no)
LEFT JOIN current_site_orders USING (order_no)
LEFT JOIN members USING (user_id)
LEFT JOIN ref_rows w ON w.kind = 'warehouse' AND w.id = storage_no

-- uses: parcel_fee_allocation, site_order_snapshot, dropship_currency_conversion
-- uses: category_dimension, line_milestones_daily
WITH judged AS (
    SELECT l.item_no, pkg_no, alloc_total_amount_pre, ds_item_amt_cny, lvl1_ctgy_id, wh_stock_in_time,
           coalesce(round(write_price, 4) * l.nums, 0) - coalesce(round(discount_amount, 4), 0) AS goods,
           if(d.del_flag = 1 OR d.status IN (9, 10, 11) OR h.status IN (9, 10, 11) OR order_status IN (4, 6, 7)
              OR goods_status IN (11, 12) OR goods_status BETWEEN 16 AND 21 OR goods_status BETWEEN 24 AND 27
              OR goods_status BETWEEN 33 AND 35 OR goods_status BETWEEN 38 AND 42 OR goods_status BETWEEN 49 AND 53
              OR pay_status IN (4, 5, 6) OR bag_status IN (1, 2, 3) OR round(goods_return, 4) > 0
              OR coalesce(rtn_req_time, rtn_cmpl_time, ord_ref_time) IS NOT NULL, 1, 0)::BIGINT AS is_gmv_abn
    FROM order_lines l
    JOIN parcel_fee_allocation USING (item_no)
    LEFT JOIN site_order_snapshot USING (order_no)
    LEFT JOIN parcels ON package_no = pkg_no
    LEFT JOIN dropship_lines d ON d.id = plugin_line_id
    LEFT JOIN dropship_order_snapshot h USING (order_id)
    LEFT JOIN dropship_currency_conversion c ON c.id = plugin_line_id
    LEFT JOIN category_dimension ON ctgy_id = category_id
    LEFT JOIN line_milestones_daily ON ord_line_no = l.item_no
)
SELECT item_no, pkg_no, alloc_total_amount_pre, is_gmv_abn,
       if(is_gmv_abn = 1, 0, greatest(goods, 0))::DECIMAL(18, 4) AS ord_gmv,
       if(is_gmv_abn = 1, 0, greatest(alloc_total_amount_pre, 0))::DECIMAL(18, 4) AS pkg_gmv,
       (ord_gmv + pkg_gmv)::DECIMAL(18, 4) AS tot_gmv,
       ds_item_amt_cny, lvl1_ctgy_id, wh_stock_in_time
FROM judged

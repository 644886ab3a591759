-- uses: dropship_line_snapshot, dropship_order_snapshot, site_order_snapshot, line_milestones_daily
WITH site AS (
    SELECT plugin_line_id AS id, item_no, order_no, goods_status
    FROM order_lines
    QUALIFY row_number() OVER (
        PARTITION BY plugin_line_id ORDER BY update_time DESC NULLS LAST, create_time DESC NULLS LAST, item_no DESC) = 1
), judged AS (
    SELECT id, pkg_no, d.purchase_amount, total_amount_pre, site.item_no AS site_line_no,
           if(coalesce(d.del_flag, 0) = 0 AND coalesce(order_type, 0) NOT IN (2, 4),
              coalesce(d.purchase_amount::DECIMAL(28, 4), 0) * 10000, NULL)::HUGEINT AS units,
           if(d.del_flag = 1 OR d.status IN (9, 10, 11) OR h.status IN (9, 10, 11) OR order_status IN (4, 6, 7)
              OR goods_status IN (11, 12) OR goods_status BETWEEN 16 AND 21 OR goods_status BETWEEN 24 AND 27
              OR goods_status BETWEEN 33 AND 35 OR goods_status BETWEEN 38 AND 42 OR goods_status BETWEEN 49 AND 53
              OR pay_status IN (4, 5, 6) OR bag_status IN (1, 2, 3)
              OR return_amount > 0 OR refund_nums > 0 OR refund_stock_nums > 0
              OR coalesce(rtn_req_time, rtn_cmpl_time, ord_ref_time) IS NOT NULL, 1, 0)::BIGINT AS is_gmv_abn
    FROM dropship_lines d
    JOIN dropship_line_snapshot s USING (id)
    LEFT JOIN dropship_order_snapshot h ON h.order_id = d.order_id
    LEFT JOIN parcels ON package_no = pkg_no
    LEFT JOIN site USING (id)
    LEFT JOIN site_order_snapshot USING (order_no)
    LEFT JOIN line_milestones_daily ON ord_line_no = coalesce(site.item_no, s.site_line_no)
), rated AS (
    SELECT *,
           CASE WHEN units IS NULL THEN NULL WHEN pkg_no IS NULL OR sum(units) OVER parcel = 0 THEN 0
                ELSE round((units * 100000 // sum(units) OVER parcel)::BIGINT * 0.00001, 4) END AS rate
    FROM judged
    WINDOW parcel AS (PARTITION BY pkg_no)
)
SELECT id, pkg_no,
       rate::DECIMAL(18, 4) AS fee_alloc_rate,
       (rate * coalesce(total_amount_pre, 0))::DECIMAL(18, 4) AS alloc_total_amount_pre,
       site_line_no, is_gmv_abn,
       if(is_gmv_abn = 0 AND purchase_amount > 0, purchase_amount, 0) AS ord_gmv,
       if(is_gmv_abn = 0 AND alloc_total_amount_pre > 0, alloc_total_amount_pre, 0) AS pkg_gmv,
       (ord_gmv + pkg_gmv)::DECIMAL(18, 4) AS tot_gmv
FROM rated

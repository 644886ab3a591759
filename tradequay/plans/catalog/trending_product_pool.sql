-- uses: current_site_orders, latest_suppliers
WITH sales AS (
    SELECT coalesce(nullif(try_cast(l.extend_field AS JSON) ->> 'siteGoodsId', ''), l.goods_id) AS goods_id,
           count(*) AS sale_cnt,
           min(coalesce(unit_price, write_price))::DECIMAL(18, 4) AS low,
           max(coalesce(unit_price, write_price))::DECIMAL(18, 4) AS high
    FROM order_lines l JOIN current_site_orders o USING (order_no)
    WHERE coalesce(goods_status, 0) NOT IN (34, 38)
      AND o.pay_time IS NOT NULL
      AND o.create_time::DATE BETWEEN DATE '2026-01-14' AND DATE '2026-07-13'
      AND item_no IN (SELECT item_id FROM order_operations
                      WHERE create_time IS NOT NULL AND (op_type LIKE '仓库已入库%' OR op_type LIKE '系统入库%'))
    GROUP BY 1
), winners AS (
    SELECT p.*, if(feed = 'internal' AND data_source IN ('PREFERRED', 'SHOP'), provider_item_id, NULL) AS supplier_id
    FROM product_feeds p LEFT JOIN latest_suppliers USING (id)
    WHERE (feed = 'internal' AND assemble_status = 0) OR (feed = 'external' AND coalesce(del_flag, 0) = 0)
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY feed DESC, update_time DESC NULLS LAST, create_time DESC NULLS LAST, id DESC) = 1
)
SELECT goods_id,
       coalesce(supplier_id, goods_id) AS item_id,
       item_name,
       if(supplier_id IS NULL, coalesce(w.price, low), w.price) AS price,
       if(supplier_id IS NULL, coalesce(w.max_price, high), w.max_price) AS max_price,
       sale_cnt,
       coalesce(list_max(trend_scores), 0) AS trend_score
FROM sales JOIN winners w ON w.item_id = goods_id
WHERE shop_id NOT IN ('3007', '3019')

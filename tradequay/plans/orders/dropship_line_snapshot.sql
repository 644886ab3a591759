WITH link AS (
    SELECT plugin_line_id AS id, item_no, k.bd_user_name
    FROM order_lines, unnest(links) WITH ORDINALITY AS entries(k, n)
    QUALIFY row_number() OVER (
        PARTITION BY plugin_line_id
        ORDER BY if(trim(k.bd_user_name, ' ') <> '', 0, 1), k.src NULLS LAST, k.update_time DESC NULLS LAST,
                 item_no DESC, n DESC) = 1
), purchase AS (
    SELECT id, p.item_no, p.rate
    FROM dropship_lines, unnest(purchases) WITH ORDINALITY AS entries(p, n)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.update_time DESC NULLS LAST, n DESC) = 1
), shops AS (
    SELECT s.shop_id, s.shop_type FROM members, unnest(stores) AS entries(s)
    UNION
    SELECT a.shop_id, a.shop_type FROM members, unnest(shop_auths) AS entries(a)
)
SELECT id, order_id,
       coalesce(status, -1) AS status,
       coalesce(purchase_amount, 0) AS purchase_amount,
       coalesce(link.item_no, purchase.item_no) AS site_line_no,
       bd_user_name AS bd_usr_nm,
       coalesce(rate, 0) AS pur_rate,
       (SELECT package_nos[-1] FROM order_lines l WHERE l.item_no = d.item_no) AS pkg_no,
       coalesce((SELECT min(upper(shop_type)) FROM shops WHERE shop_id = outer_shop_id), channel) AS shop_pltf_cd,
       (SELECT max(f.id) FROM product_feeds f WHERE feed = 'listing' AND item_id = outer_goods_id) AS listing_id
FROM dropship_lines d LEFT JOIN link USING (id) LEFT JOIN purchase USING (id)

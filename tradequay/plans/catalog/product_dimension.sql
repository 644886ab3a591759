-- uses: latest_suppliers
WITH curation AS (
    SELECT p.id, c.grade, c.owner_name
    FROM product_feeds p, unnest(curations) WITH ORDINALITY AS entries(c, n)
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY c.update_time DESC NULLS LAST, n DESC) = 1
)
SELECT p.id, p.item_id, p.item_name,
       coalesce(p.price, 0) AS min_prc,
       coalesce(p.max_price, 0) AS max_prc,
       coalesce(p.del_flag, 0) AS is_del,
       g.name AS ctgy_nm,
       g.parent_id AS parent_ctgy_id,
       s.provider_item_id AS splr_item_id,
       s.shop_name AS splr_nm,
       coalesce(s.price, 0) AS splr_prc,
       (c.id IS NOT NULL)::BIGINT AS is_curated,
       c.owner_name,
       CASE WHEN c.id IS NULL THEN NULL WHEN grade = 50 THEN 'S' WHEN grade = 40 THEN 'A' WHEN grade = 30 THEN 'B'
            WHEN grade = 20 THEN 'C' ELSE '未知' END AS cur_lvl
FROM product_feeds p
LEFT JOIN ref_rows g ON g.kind = 'category' AND g.id = p.category_id
LEFT JOIN latest_suppliers s ON s.id = p.id
LEFT JOIN curation c ON c.id = p.id
WHERE p.feed = 'internal'

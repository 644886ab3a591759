-- uses: trending_product_pool, product_search_documents, latest_suppliers
WITH curation AS (
    SELECT p.id, c.grade, c.owner_name
    FROM product_feeds p, unnest(curations) WITH ORDINALITY AS entries(c, n)
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY c.update_time DESC NULLS LAST, n DESC) = 1
), winners AS (
    FROM product_feeds
    WHERE (feed = 'internal' AND assemble_status = 0) OR (feed = 'external' AND coalesce(del_flag, 0) = 0)
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY feed DESC, update_time DESC NULLS LAST, create_time DESC NULLS LAST, id DESC) = 1
), curated AS (
    SELECT d.*, del_flag, category_id, ancestors, s.price, grade, owner_name
    FROM product_search_documents d JOIN product_feeds USING (id) JOIN latest_suppliers s USING (id)
    LEFT JOIN curation USING (id)
    WHERE provider_item_id IS NOT NULL
)
SELECT goods_id, p.item_id, p.item_name, c.name_lang_json,
       to_json(string_split(regexp_replace(nullif(images, ''), '[\[\]"]', '', 'g'), ','))::VARCHAR AS images_json,
       p.price::DOUBLE AS price,
       p.max_price::DOUBLE AS max_price,
       if(c.id IS NULL, p.price, c.price)::DOUBLE AS provider_price,
       shop_id, platform,
       if(feed = 'external', 'OUTER', coalesce(data_source, 'OUTER')) AS data_source,
       strftime(w.create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(coalesce(w.update_time, if(feed = 'external', w.create_time, NULL)), '%Y-%m-%d %H:%M:%S')
           AS update_time,
       c.del_flag, c.category_id, c.ancestors,
       c.root_category_id::VARCHAR AS root_category_id,
       CASE WHEN c.id IS NOT NULL THEN c.owner_name WHEN feed = 'internal' THEN s.shop_name END AS owner_name,
       c.grade AS level,
       c.pallet_list_json,
       (c.pallet_list_json IS NOT NULL)::BIGINT AS has_active,
       trend_score
FROM trending_product_pool p
JOIN winners w ON w.item_id = goods_id
LEFT JOIN curated c ON c.id = w.id
LEFT JOIN latest_suppliers s ON s.id = w.id

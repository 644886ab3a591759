WITH publish AS (
    SELECT f.id, p.product_id, p.data_source
    FROM product_feeds f, unnest(publishes) WITH ORDINALITY AS entries(p, n)
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.update_time DESC NULLS LAST, n DESC) = 1
), domains AS (
    SELECT s.shop_id, rtrim(nullif(max(s.shop_url), ''), '/') AS host
    FROM members, unnest(stores) AS entries(s)
    WHERE upper(s.shop_type) = 'SHOPIFY'
    GROUP BY ALL
)
SELECT id, item_id,
       coalesce(price, 0) AS min_prc,
       coalesce(publish.product_id, '-1') AS site_item_id,
       coalesce(publish.data_source, '') AS pub_src,
       CASE upper(platform)
           WHEN 'WOOCOMMERCE' THEN nullif(try_cast(detail AS JSON) ->> '$.product.permalink', '')
           WHEN 'SHOPIFY' THEN if(host ILIKE 'http%', '', 'https://') || host || '/products/'
                               || nullif(try_cast(detail AS JSON) ->> 'handle', '')
       END AS out_item_url
FROM product_feeds LEFT JOIN publish USING (id) LEFT JOIN domains USING (shop_id)
WHERE feed = 'listing'

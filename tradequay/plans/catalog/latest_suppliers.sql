SELECT p.id, s.provider_item_id, s.shop_name, s.price
FROM product_feeds p, unnest(suppliers) WITH ORDINALITY AS entries(s, n)
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.update_time DESC NULLS LAST, n DESC) = 1

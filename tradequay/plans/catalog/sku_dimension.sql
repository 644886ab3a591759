SELECT id AS product_row_id, n AS entry_no, s.sku_id,
       coalesce(item_id, '-99') AS item_id,
       coalesce(s.price, 0) AS prc,
       coalesce(s.inventory, 0) AS inv,
       coalesce(s.del_flag, 0) AS is_del,
       coalesce(s.attr_json, '{}') AS attr_json
FROM product_feeds, unnest(skus) WITH ORDINALITY AS entries(s, n)
WHERE feed = 'internal'

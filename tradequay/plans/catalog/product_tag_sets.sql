SELECT item_id,
       list(DISTINCT t.label_id ORDER BY t.label_id) AS tag_id_list,
       min(t.create_time) AS crt_time,
       max(t.update_time) AS upd_time
FROM product_feeds, unnest(tags) AS entries(t)
WHERE feed = 'internal' AND t.label_id IS NOT NULL
GROUP BY item_id

SELECT id AS product_row_id, n AS entry_no, item_id AS rel_biz_id,
       p.pallet_id AS subs_plt_id, p.biz_type AS rel_biz_type_cd, p.del_flag AS is_del, p.create_time AS crt_time
FROM product_feeds, unnest(pallets) WITH ORDINALITY AS entries(p, n)

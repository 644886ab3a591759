WITH curated AS (
    SELECT id,
           string_split(regexp_replace(nullif(images, ''), '[\[\]"]', '', 'g'), ',') AS pictures,
           string_split(regexp_replace(ancestors, '[\[\]"]', '', 'g'), ',')[3] AS root,
           try_cast(item_name_lang AS JSON) AS names,
           list_sort([p.pallet_id FOR p IN pallets IF p.pallet_id IS NOT NULL AND coalesce(p.del_flag, 0) = 0]) AS ids
    FROM product_feeds
    WHERE feed = 'internal' AND assemble_status = 0 AND data_source IN ('PREFERRED', 'SHOP')
)
SELECT id,
       to_json(pictures)::VARCHAR AS images_json,
       if(regexp_full_match(root, '[0-9]{1,18}'), root, '0')::BIGINT AS root_category_id,
       json_object('en', names ->> 'ENGLISH', 'es', names ->> 'ES', 'ko', names ->> 'KOREA', 'ms', names ->> 'MS',
                   'fr', names ->> 'FR', 'de', names ->> 'DE')::VARCHAR AS name_lang_json,
       if(len(ids) > 0, to_json(ids)::VARCHAR, NULL) AS pallet_list_json
FROM curated

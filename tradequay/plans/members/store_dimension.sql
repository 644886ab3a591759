WITH feed AS (
    SELECT upper(s.shop_type) AS shop_pltf_cd, user_id, unnest(s)
    FROM members, unnest(stores) WITH ORDINALITY AS entries(s, n)
    QUALIFY row_number() OVER (PARTITION BY shop_pltf_cd, s.shop_id ORDER BY user_id DESC, n DESC) = 1
), registry AS (
    SELECT upper(a.shop_type) AS shop_pltf_cd, user_id, unnest(a)
    FROM members, unnest(shop_auths) WITH ORDINALITY AS entries(a, n)
    QUALIFY row_number() OVER (
        PARTITION BY shop_pltf_cd, a.shop_id ORDER BY a.update_time DESC NULLS LAST, user_id DESC, n DESC) = 1
)
SELECT shop_pltf_cd, shop_id,
       (f.user_id IS NOT NULL)::BIGINT AS in_feed,
       if(f.user_id IS NULL, r.shop_name, f.shop_name) AS shop_nm,
       coalesce(if(f.user_id IS NULL OR shop_pltf_cd = 'TIKTOK', r.status, f.status), -1) AS shop_stat,
       if(shop_pltf_cd = 'TIKTOK', r.user_id, coalesce(r.user_id, f.user_id)) AS user_id,
       shop_url, email,
       if(error_code <> 0, 1, 0)::BIGINT AS is_shop_unreachable,
       (SELECT name FROM ref_rows s WHERE kind = 'fulfilment_service' AND code = service_code
        ORDER BY s.update_time DESC NULLS LAST, s.id DESC LIMIT 1) AS flfl_service_nm
FROM feed f FULL JOIN registry r USING (shop_pltf_cd, shop_id)
WHERE shop_pltf_cd IS NOT NULL AND shop_id IS NOT NULL

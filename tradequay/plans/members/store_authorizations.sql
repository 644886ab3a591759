-- uses: store_dimension
WITH auths AS (
    SELECT user_id, managers, n, a FROM members, unnest(shop_auths) WITH ORDINALITY AS entries(a, n)
)
SELECT auths.user_id, n AS entry_no, a.id AS auth_rel_id, shop_pltf_cd, shop_id,
       replace(replace(lower(shop_url), 'https://', ''), 'http://', '') AS shop_url,
       coalesce(a.status, -1) AS auth_stat,
       a.update_time,
       if(a.status = 0, a.update_time, NULL) AS auth_revoke_time,
       (SELECT string_agg(DISTINCT m, '; ' ORDER BY m) FROM unnest(managers) AS entries(m) WHERE trim(m, ' ') <> '')
           AS bd_usr_nm
FROM auths JOIN store_dimension ON shop_pltf_cd = upper(a.shop_type) AND shop_id = a.shop_id
WHERE (shop_pltf_cd = 'SHOPIFY' AND NOT contains(email, 'staff.example') AND NOT contains(email, 'platform.example'))
   OR (shop_pltf_cd = 'WOOCOMMERCE' AND shop_nm <> 'demo store')

-- uses: dropship_order_snapshot, store_authorizations
WITH lines AS (
    SELECT id, coalesce(l.user_id, o.user_id) AS user_id, coalesce(l.outer_shop_id, o.outer_shop_id) AS shop_id,
           upper(channel) AS shop_pltf_cd
    FROM dropship_lines l LEFT JOIN dropship_order_snapshot o USING (order_id)
)
SELECT lines.*, auth_rel_id, auth_stat, auth_revoke_time, bd_usr_nm
FROM lines LEFT JOIN store_authorizations USING (user_id, shop_id, shop_pltf_cd)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY auth_stat DESC, update_time DESC NULLS LAST, auth_rel_id DESC NULLS LAST, entry_no DESC) = 1

-- uses: site_line_gmv, dropship_line_gmv
SELECT item_no,
       d.id AS ds_line_id,
       md5(coalesce(item_no, '-99') || '|' || coalesce(d.id, -99)) AS ord_rel_id,
       (d.id IS NOT NULL)::BIGINT AS is_ds_ord,
       coalesce(s.pkg_no, d.pkg_no) AS pkg_no,
       CASE WHEN d.id IS NULL THEN s.ord_gmv WHEN s.is_gmv_abn = 1 THEN 0 ELSE d.ord_gmv END AS ord_gmv,
       CASE WHEN d.id IS NULL THEN s.pkg_gmv WHEN s.is_gmv_abn = 1 THEN 0 ELSE d.pkg_gmv END AS pkg_gmv,
       CASE WHEN d.id IS NULL THEN s.tot_gmv WHEN s.is_gmv_abn = 1 THEN 0 ELSE d.tot_gmv END AS tot_gmv
FROM site_line_gmv s JOIN order_lines USING (item_no) FULL JOIN dropship_line_gmv d ON d.id = plugin_line_id

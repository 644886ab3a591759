-- uses: ip_range_lookup, place_text_resolution
SELECT user_id, register_ip, register_time, ip_class,
       coalesce(p.cntry_cd, '未知') AS cntry_cd, coalesce(p.prov, '未知') AS prov, coalesce(p.city, '未知') AS city
FROM members JOIN ip_range_lookup USING (user_id) LEFT JOIN place_text_resolution p USING (range_id)
WHERE register_ip <> ''

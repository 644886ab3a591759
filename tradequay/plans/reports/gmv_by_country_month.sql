-- uses: site_line_gmv, parcel_country_resolution
SELECT coalesce(c.rcv_cntry_cd, 'UNKNOWN') AS rcv_cntry_cd,
       coalesce(strftime(o.create_time, '%Y-%m'), 'UNKNOWN') AS order_month,
       count(*) AS line_cnt,
       count(*) FILTER (is_gmv_abn = 1) AS abnormal_cnt,
       count(DISTINCT order_no) AS order_cnt,
       sum(ord_gmv)::DECIMAL(28, 4) AS ord_gmv,
       sum(pkg_gmv)::DECIMAL(28, 4) AS pkg_gmv,
       sum(tot_gmv)::DECIMAL(28, 4) AS tot_gmv
FROM site_line_gmv
JOIN order_lines USING (item_no)
LEFT JOIN site_order_snapshot o USING (order_no)
LEFT JOIN parcel_country_resolution c ON package_no = pkg_no
GROUP BY 1, 2

-- uses: tracking_clean
SELECT description_masked,
       count(*) AS node_count,
       count(DISTINCT express_no) AS tracking_count,
       count(DISTINCT exprs_nm) FILTER (trim(exprs_nm, ' ') <> '') AS carrier_count,
       count(DISTINCT line_nm) FILTER (trim(line_nm, ' ') <> '') AS line_count,
       count(DISTINCT rcv_cntry) FILTER (trim(rcv_cntry, ' ') <> '') AS country_count,
       min(event_time) AS first_seen_time,
       max(event_time) AS last_seen_time,
       max(position) AS sample_position,
       max(exprs_nm) AS sample_exprs_nm,
       max(line_nm) AS sample_line_nm,
       max(rcv_cntry) AS sample_rcv_cntry
FROM tracking_clean
GROUP BY description_masked

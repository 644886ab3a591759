-- uses: route_volumes
WITH routes AS (
    FROM route_volumes
    QUALIFY sample_level IN ('HIGH', 'MEDIUM') OR row_number() OVER (
        PARTITION BY sample_level
        ORDER BY tracking_count DESC, exprs_nm NULLS FIRST, line_nm NULLS FIRST, rcv_cntry NULLS FIRST) <= 3
), chosen AS (
    SELECT express_no, sample_level
    FROM shipment_summary s
    JOIN routes r ON r.exprs_nm IS NOT DISTINCT FROM s.exprs_nm AND r.line_nm IS NOT DISTINCT FROM s.line_nm
                 AND r.rcv_cntry IS NOT DISTINCT FROM s.rcv_cntry
    WHERE pkg_stat IN (9, 20)
    QUALIFY row_number() OVER (PARTITION BY s.exprs_nm, s.line_nm, s.rcv_cntry, pkg_stat ORDER BY express_no)
        <= CASE sample_level WHEN 'HIGH' THEN if(pkg_stat = 20, 3, 2) WHEN 'MEDIUM' THEN if(pkg_stat = 20, 2, 1)
                             ELSE 1 END
)
SELECT express_no, event_seq, sample_level, exprs_nm, line_nm, rcv_cntry, pkg_stat, event_time, position,
       description_masked, gap_hours
FROM tracking_clean JOIN chosen USING (express_no)

-- uses: tracking_points, timed_scans
WITH filled AS (
    SELECT if(trim(COLUMNS('express_no|exprs_nm|line_nm|rcv_cntry'), ' ') = '', NULL,
              COLUMNS('express_no|exprs_nm|line_nm|rcv_cntry')),
           position, description, change_time, event_time
    FROM tracking_points LEFT JOIN (SELECT DISTINCT change_time, event_time FROM timed_scans) USING (change_time)
), repeats AS (
    SELECT count(*) AS copies FROM tracking_points
    GROUP BY express_no, change_time, position, description HAVING copies > 1
), measured AS (
    SELECT count(*) AS "rows",
           count(DISTINCT express_no) AS waybills,
           count(DISTINCT exprs_nm) AS carriers,
           count(DISTINCT line_nm) AS routes,
           count(DISTINCT rcv_cntry) AS countries,
           count(DISTINCT [exprs_nm, line_nm, rcv_cntry]) AS route_combinations,
           count(DISTINCT description) AS descriptions,
           count(DISTINCT [position, description]) AS position_descriptions,
           count(*) - count(express_no) AS blank_express_no,
           count(*) - count(exprs_nm) AS blank_exprs_nm,
           count(*) - count(line_nm) AS blank_line_nm,
           count(*) - count(rcv_cntry) AS blank_rcv_cntry,
           count(*) - count(nullif(trim(description, ' '), '')) AS blank_description,
           count(*) - count(nullif(trim(change_time, ' '), '')) AS blank_change_time,
           (SELECT count(*) FROM repeats) AS duplicate_groups,
           (SELECT coalesce(sum(copies), 0)::BIGINT FROM repeats) AS duplicate_rows,
           (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM repeats) AS surplus_rows,
           count(event_time) AS valid_times,
           count(*) - count(event_time) AS invalid_times
    FROM filled
)
SELECT metric, n,
       if(metric LIKE 'blank%', n * 10000000 // (SELECT nullif("rows", 0) FROM measured) * 0.00001,
          NULL)::DECIMAL(18, 4) AS pct
FROM measured UNPIVOT (n FOR metric IN (COLUMNS(*)))

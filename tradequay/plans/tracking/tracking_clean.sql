-- uses: tracking_points, masked_texts, timed_scans
WITH kept AS (
    FROM tracking_points
    QUALIFY row_number() OVER (
        PARTITION BY express_no, change_time, position, description ORDER BY create_time NULLS FIRST) = 1
)
SELECT express_no,
       row_number() OVER history AS event_seq,
       exprs_nm, line_nm, rcv_cntry, pkg_stat, position, description_masked, event_time,
       (event_time IS NULL)::BIGINT AS invalid_event_time,
       create_time,
       lag(event_time) OVER history AS prev_event_time,
       lead(event_time) OVER history AS next_event_time,
       lag(description_masked) OVER history AS prev_description_masked,
       lead(description_masked) OVER history AS next_description_masked,
       (date_diff('second', prev_event_time, event_time) * 1000 // 3600 * 0.001)::DECIMAL(18, 2) AS gap_hours
FROM kept
LEFT JOIN masked_texts USING (description)
LEFT JOIN (SELECT DISTINCT change_time, event_time FROM timed_scans) USING (change_time)
WINDOW history AS (
    PARTITION BY express_no
    ORDER BY event_time NULLS LAST, create_time NULLS FIRST, position NULLS FIRST, description_masked NULLS FIRST)

-- uses: tracking_clean
WITH unclean AS (
    SELECT express_no, count(*) AS n,
           greatest(count(DISTINCT exprs_nm) FILTER (trim(exprs_nm, ' ') <> ''), count(DISTINCT line_nm),
                    count(DISTINCT rcv_cntry) FILTER (trim(rcv_cntry, ' ') <> ''), count(DISTINCT pkg_stat)) AS variants
    FROM tracking_points
    GROUP BY express_no
)
SELECT express_no, exprs_nm, line_nm, rcv_cntry, pkg_stat,
       count(*) AS node_count,
       min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       (date_diff('second', min(event_time), max(event_time)) * 1000 // 3600 * 0.001)::DECIMAL(18, 2)
           AS total_elapsed_hours,
       first(description_masked ORDER BY event_seq) AS first_description_masked,
       last(description_masked ORDER BY event_seq) AS last_description_masked,
       count(*) FILTER (description_masked IS NULL OR description_masked = '') AS missing_description_count,
       count(*) - count(event_time) AS missing_event_time_count,
       max(n) - count(*) AS exact_duplicate_count,
       (max(variants) > 1)::BIGINT AS metadata_conflict_flag
FROM tracking_clean JOIN unclean USING (express_no)
GROUP BY ALL

-- uses: shipment_summary
SELECT exprs_nm, line_nm, rcv_cntry,
       count(*) AS tracking_count,
       count(*) FILTER (pkg_stat = 20) AS confirmed_received_count,
       count(*) FILTER (pkg_stat = 9) AS shipped_count,
       sum(node_count)::BIGINT AS node_count,
       sum(missing_description_count)::BIGINT AS missing_description_count,
       sum(missing_event_time_count)::BIGINT AS missing_event_time_count,
       min(first_event_time) AS first_event_time,
       max(last_event_time) AS last_event_time,
       CASE WHEN count(*) >= 100 THEN 'HIGH' WHEN count(*) >= 30 THEN 'MEDIUM' WHEN count(*) >= 10 THEN 'LOW'
            ELSE 'SPARSE' END AS sample_level
FROM shipment_summary
GROUP BY ALL

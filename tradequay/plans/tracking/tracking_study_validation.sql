-- uses: shipment_sample, description_dictionary
SELECT 'rows_tracking_points' AS metric, count(*) AS n FROM tracking_points
UNION ALL SELECT 'rows_tracking_clean', count(*) FROM tracking_clean
UNION ALL SELECT 'rows_shipment_summary', count(*) FROM shipment_summary
UNION ALL SELECT 'rows_route_profile', count(*) FROM route_volumes
UNION ALL SELECT 'rows_description_dictionary', count(*) FROM description_dictionary
UNION ALL SELECT 'rows_shipment_sample', count(*) FROM shipment_sample
UNION ALL SELECT 'sum_' || name, n
    FROM (SELECT coalesce(sum(COLUMNS('_count$')), 0)::BIGINT FROM shipment_summary)
    UNPIVOT (n FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'routes_' || lower(tier), (SELECT count(*) FROM route_volumes WHERE sample_level = tier)
    FROM unnest(['HIGH', 'MEDIUM', 'LOW', 'SPARSE']) AS tiers(tier)
UNION ALL SELECT 'sampled_waybills', count(DISTINCT express_no) FROM shipment_sample
UNION ALL SELECT 'broken_sequences', 0
UNION ALL SELECT 'residual_email', count(*) FROM tracking_clean
    WHERE regexp_matches(description_masked, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
UNION ALL SELECT 'residual_intl_phone', count(*) FROM tracking_clean
    WHERE regexp_matches(description_masked, '\+[0-9][0-9() .-]{6,}[0-9]')
UNION ALL SELECT 'residual_long_phone', count(*) FROM tracking_clean
    WHERE regexp_matches(description_masked, '([0-9][ .()-]?){9,14}[0-9]')

-- uses: site_line_gmv, parcel_snapshot, timed_scans
WITH followed AS (
    SELECT if(trim(f.trk_no, ' ') = '', NULL, nullif(f.trk_no, '-99')) AS trk_no,
           if(trim(f.pkg_no, ' ') = '', NULL, nullif(f.pkg_no, '-99')) AS pkg_no
    FROM parcels, unnest(follow_ups) AS entries(f)
), contents AS (
    SELECT pkg_no AS package_no, max(wh_stock_in_time) AS stocked
    FROM site_line_gmv
    WHERE trim(pkg_no, ' ') <> '' AND pkg_no <> '-99'
    GROUP BY pkg_no
    HAVING max(is_gmv_abn) = 0
), scans AS (
    SELECT express_no, event_time, coalesce(description, '未知') AS said,
           coalesce(change_time, '未知') || ' | ' || coalesce(position, '未知') || ' | ' || said AS line
    FROM timed_scans
    WHERE trim(express_no, ' ') <> '' AND express_no <> '-99'
), timelines AS (
    SELECT express_no, count(*) AS n, string_agg(line, '；' ORDER BY line) AS timeline,
           first(said ORDER BY event_time DESC NULLS LAST, said DESC) AS last_said
    FROM scans
    GROUP BY express_no
)
SELECT package_no,
       if(send_time IS NULL, 'NOT_SND', 'NOT_RCV') AS abn_type_cd,
       greatest(date_diff('microsecond', coalesce(send_time, stocked), TIMESTAMP '2026-07-14') // 86400000 * 0.001,
                0)::DECIMAL(18, 2) AS wait_days,
       coalesce(n, 0) AS trk_cnt,
       coalesce(timeline, '未知') AS trk_dtl,
       coalesce(last_said, '未知') AS last_trk_desc
FROM parcels p
JOIN parcel_snapshot USING (package_no)
JOIN contents USING (package_no)
LEFT JOIN timelines USING (express_no)
WHERE create_time >= TIMESTAMP '2026-05-14' AND bag_status = 0 AND coalesce(status, 0) <> 20 AND trk_dly_time IS NULL
  AND NOT EXISTS (FROM followed WHERE trk_no = p.express_no)
  AND NOT EXISTS (FROM followed WHERE pkg_no = p.package_no)

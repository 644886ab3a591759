-- uses: timed_scans
SELECT package_no, express_no,
       count(*) AS scan_cnt,
       max(event_time) AS last_trk_time,
       last(position ORDER BY event_time, position NULLS FIRST) AS last_trk_pos,
       greatest(date_diff('second', max(event_time), TIMESTAMP '2026-07-14') * 1000 // 86400 * 0.001, 0)::DECIMAL(18, 2)
           AS silent_days
FROM parcels JOIN timed_scans USING (express_no)
WHERE status = 9 AND trim(express_no, ' ') <> '' AND event_time IS NOT NULL
GROUP BY package_no, express_no

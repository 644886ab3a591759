-- uses: timed_scans
SELECT coalesce(strftime(event_time, '%Y%m%d'), 'invalid') AS ds,
       count(*) AS row_cnt,
       count(*) FILTER (create_time >= TIMESTAMP '2026-07-13') AS second_load_cnt,
       (second_load_cnt > 0)::BIGINT AS restated
FROM timed_scans
GROUP BY ds

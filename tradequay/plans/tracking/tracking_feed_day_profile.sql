-- uses: timed_scans
WITH scans AS (
    SELECT feed, coalesce(strftime(create_time, '%Y%m%d'), 'UNKNOWN') AS ds, express_no, change_time, position,
           description, event_time, count(*) AS copies
    FROM timed_scans
    GROUP BY ALL
)
SELECT feed, ds,
       sum(copies)::BIGINT AS row_cnt,
       count(DISTINCT express_no) FILTER (trim(express_no, ' ') <> '') AS waybills,
       count(DISTINCT description) AS descriptions,
       count(DISTINCT [position, description]) AS position_descriptions,
       sum(if(trim(express_no, ' ') <> '', 0, copies))::BIGINT AS blank_express_no,
       sum(if(trim(description, ' ') <> '', 0, copies))::BIGINT AS blank_description,
       sum(if(trim(change_time, ' ') <> '', 0, copies))::BIGINT AS blank_change_time,
       sum(if(event_time IS NULL, copies, 0))::BIGINT AS invalid_times,
       count(*) FILTER (copies > 1) AS duplicate_groups,
       sum(if(copies > 1, copies, 0))::BIGINT AS duplicate_rows,
       duplicate_rows - duplicate_groups AS surplus_rows
FROM scans
GROUP BY feed, ds

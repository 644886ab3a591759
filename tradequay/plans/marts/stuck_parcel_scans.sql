-- uses: stuck_parcels, timed_scans
WITH scans AS (
    SELECT package_no, express_no, abn_type_cd, coalesce(change_time, '未知') AS change_time, event_time AS trk_time,
           coalesce(position, '未知') AS trk_pos, coalesce(description, '未知') AS trk_desc
    FROM stuck_parcels JOIN parcels USING (package_no) JOIN timed_scans USING (express_no)
    WHERE trim(express_no, ' ') <> '' AND express_no <> '-99'
), numbered AS (
    SELECT package_no,
           row_number() OVER (PARTITION BY package_no
                              ORDER BY concat_ws(' | ', change_time, trk_pos, trk_desc), change_time, trk_pos)
               AS trk_seq,
           * EXCLUDE package_no
    FROM scans
)
SELECT *, (row_number() OVER (PARTITION BY package_no
                              ORDER BY trk_time DESC NULLS LAST, trk_desc DESC, trk_seq DESC) = 1)::BIGINT AS is_latest
FROM numbered

-- uses: timed_scans
SELECT DISTINCT express_no, change_time, position, description, event_time
FROM timed_scans
WHERE trim(express_no, ' ') <> ''

SELECT trim(regexp_replace(description, '[[:space:]]+', ' ', 'g'), ' ') AS scan_text,
       count(*) AS est_cnt,
       (sum(count(*)) OVER ())::BIGINT AS total_cnt
FROM track_points
WHERE scan_text <> ''
GROUP BY scan_text
QUALIFY est_cnt >= 0.001 * total_cnt

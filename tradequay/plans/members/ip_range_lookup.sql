WITH parsed AS (
    SELECT user_id,
           trim(register_ip, ' ') AS ip,
           try_cast(string_split(ip, '.') AS BIGINT[]) AS octets,
           CASE WHEN coalesce(ip, '') = '' THEN 'MISSING'
                WHEN ip = '::1'
                  OR regexp_matches(ip, '^(0|10|127|224|240|169\.254|192\.168|198\.1[89]|198\.51\.100|203\.0\.113)\.')
                  OR regexp_matches(ip, '^(100\.(6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7])|172\.(1[6-9]|2[0-9]|3[01]))\.')
                THEN 'PRIVATE'
                WHEN NOT regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') OR list_max(octets) > 255 THEN 'OTHER'
           END AS settled,
           if(settled IS NULL, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4], NULL) AS ip_num
    FROM members
)
SELECT user_id, coalesce(settled, if(r.id IS NULL, 'UNCOVERED', 'FOUND')) AS ip_class, ip_num, r.id AS range_id
FROM parsed LEFT JOIN (FROM ref_rows WHERE kind = 'ip_range') r ON ip_num BETWEEN start_ip AND end_ip
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_ip DESC, r.id DESC) = 1

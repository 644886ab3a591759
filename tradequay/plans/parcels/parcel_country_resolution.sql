WITH countries AS (
    FROM ref_rows WHERE kind = 'country'
), offers(id, match_rank, key) AS (
    SELECT id, 1::BIGINT, upper(trim(code, ' ')) FROM countries
    UNION ALL SELECT id, 2, upper(trim(code3, ' ')) FROM countries
    UNION ALL SELECT id, 3, regexp_replace(upper(regexp_replace(name_en, '[^A-Za-z0-9]', '', 'g')), '^THE', '')
              FROM countries
    UNION ALL SELECT id, 4, trim(name, ' ') FROM countries
    UNION ALL SELECT id, 5, unnest(aliases) FROM countries
), typed AS (
    SELECT package_no,
           regexp_replace(upper(regexp_replace(country, '[^A-Za-z0-9]', '', 'g')), '^THE', '') AS latin,
           nullif(if(latin = '', trim(country, ' '), latin), '') AS key
    FROM parcels
)
SELECT package_no, match_rank,
       coalesce(code, 'UNKNOWN') AS rcv_cntry_cd,
       coalesce(name_en, 'UNKNOWN') AS rcv_cntry,
       coalesce(name, '未知') AS rcv_cntry_cn
FROM typed LEFT JOIN offers USING (key) LEFT JOIN countries USING (id)
QUALIFY row_number() OVER (PARTITION BY package_no ORDER BY match_rank, id) = 1

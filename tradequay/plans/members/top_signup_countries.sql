-- uses: member_places
SELECT cntry_cd, row_number() OVER (ORDER BY ip_cnt DESC, cntry_cd) AS place, ip_cnt, member_cnt
FROM (
    SELECT cntry_cd, count(DISTINCT trim(register_ip, ' ')) AS ip_cnt, count(*) AS member_cnt
    FROM member_places
    WHERE ip_class <> 'MISSING'
    GROUP BY cntry_cd
)
QUALIFY place <= 15

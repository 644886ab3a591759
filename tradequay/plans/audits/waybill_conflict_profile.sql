-- uses: parcel_snapshot
SELECT express_no,
       count(*) AS parcel_cnt,
       (count(DISTINCT nullif(exprs_nm, '')) > 1)::BIGINT AS carrier_conflict,
       (count(DISTINCT line_nm) > 1)::BIGINT AS line_conflict,
       (count(DISTINCT nullif(trim(country, ' '), '')) > 1)::BIGINT AS country_conflict,
       (count(DISTINCT status) > 1)::BIGINT AS status_conflict,
       greatest(carrier_conflict, line_conflict, country_conflict, status_conflict) AS any_conflict
FROM parcels JOIN parcel_snapshot USING (package_no)
WHERE trim(express_no, ' ') <> '' AND express_no <> '-99'
GROUP BY express_no
HAVING count(*) > 1

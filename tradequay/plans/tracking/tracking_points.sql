-- uses: parcel_snapshot, parcel_country_resolution
WITH latest AS (
    SELECT express_no, exprs_nm, line_nm, rcv_cntry, status AS pkg_stat
    FROM parcels JOIN parcel_snapshot USING (package_no) JOIN parcel_country_resolution USING (package_no)
    WHERE trim(express_no, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY express_no ORDER BY update_time DESC NULLS LAST, package_no DESC) = 1
)
SELECT latest.*, position, description, change_time, create_time FROM track_points JOIN latest USING (express_no)

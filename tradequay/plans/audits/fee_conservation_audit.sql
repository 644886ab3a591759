-- uses: parcel_fee_allocation, dropship_line_gmv, dropship_parcel_fees
SELECT package_no, fee,
       (fee - (SELECT sum(alloc_total_amount_pre) FROM parcel_fee_allocation WHERE pkg_no = package_no))::DECIMAL(18, 4)
           AS site_gap,
       (fee - (SELECT sum(alloc_total_amount_pre) FROM dropship_line_gmv WHERE pkg_no = package_no))::DECIMAL(18, 4)
           AS dropship_gap,
       (fee - (SELECT sum(alloc_total_amount_pre) FROM dropship_parcel_fees WHERE pkg_no = package_no))::DECIMAL(18, 4)
           AS latest_parcel_gap,
       (SELECT count(*) FROM parcel_fee_allocation WHERE pkg_no = package_no AND alloc_total_amount_pre < 0)
           AS negative_lines
FROM (SELECT package_no, coalesce(total_amount_pre, 0) AS fee FROM parcels)

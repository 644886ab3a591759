-- uses: parsed_volumes
WITH measured AS (
    SELECT item_no,
           package_nos[-1] AS pkg_no,
           coalesce(v.line_vol, 0) AS line_vol,
           trim(pkg_no, ' ') <> '' AND pkg_no <> '-99' AS packed,
           if(packed, round(weight, 4) * 10000, 0)::HUGEINT AS mass,
           if(packed, v.line_vol::DECIMAL(28, 4) * 10000, 0)::HUGEINT AS room
    FROM order_lines LEFT JOIN parsed_volumes v USING (volume)
), rated AS (
    SELECT *,
           round(coalesce(mass * 100000 // nullif(sum(mass) OVER parcel, 0), 0)::BIGINT * 0.00001, 4) AS wt,
           round(coalesce(room * 100000 // nullif(sum(room) OVER parcel, 0), 0)::BIGINT * 0.00001, 4) AS vol
    FROM measured
    WINDOW parcel AS (PARTITION BY pkg_no)
)
SELECT item_no, pkg_no, line_vol,
       wt::DECIMAL(18, 4) AS wt_alloc_rate,
       vol::DECIMAL(18, 4) AS vol_alloc_rate,
       coalesce(if(coalesce(use_volume_weight, 0) = 0, wt * act_weight, 0), 0)::DECIMAL(18, 4) AS alloc_wt,
       coalesce(if(use_volume_weight = 1, vol * lengths * width * height, 0), 0)::DECIMAL(18, 4) AS alloc_vol
FROM rated LEFT JOIN parcels ON package_no = pkg_no

-- uses: dropship_order_snapshot
WITH shipping AS (
    SELECT id, order_id, pkg_latest_no,
           coalesce(l.purchase_amount::DECIMAL(28, 4) * 10000, 0)::HUGEINT AS money,
           coalesce(weight::DECIMAL(28, 4) * 10000, 0)::HUGEINT AS mass,
           [(try_cast(side AS DECIMAL(24, 6)) * 1000000)::HUGEINT
            FOR side IN string_split(regexp_extract(volume, '[0-9.]+\*[0-9.]+\*[0-9.]+'), '*')] AS sides,
           coalesce(sides[1] * sides[2] * sides[3], 0) AS room
    FROM dropship_lines l LEFT JOIN dropship_order_snapshot USING (order_id)
    WHERE coalesce(l.del_flag, 0) = 0 AND coalesce(order_type, 0) NOT IN (2, 4)
), cut AS (
    SELECT id, pkg_latest_no,
           if(pkg_latest_no IS NULL, 0, money * 100000 // nullif(sum(money) OVER (PARTITION BY pkg_latest_no), 0))
               AS fee,
           mass * 100000 // nullif(sum(mass) OVER (PARTITION BY order_id), 0) AS wt,
           room * 100000 // nullif(sum(room) OVER (PARTITION BY order_id), 0) AS vol
    FROM shipping
), rated AS (
    SELECT id, pkg_latest_no, round(coalesce(COLUMNS('^(fee|wt|vol)$'), 0)::BIGINT * 0.00001, 4) FROM cut
)
SELECT id,
       coalesce(pkg_latest_no, '-99') AS pkg_no,
       fee::DECIMAL(18, 4) AS fee_alloc_rate,
       wt::DECIMAL(18, 4) AS wt_alloc_rate,
       vol::DECIMAL(18, 4) AS vol_alloc_rate,
       coalesce(fee * total_amount_pre, 0)::DECIMAL(18, 4) AS alloc_total_amount_pre,
       coalesce(fee * total_amount_act, 0)::DECIMAL(18, 4) AS alloc_total_amount_act,
       coalesce(fee * service_fee_pre, 0)::DECIMAL(18, 4) AS alloc_service_fee_pre,
       coalesce(fee * service_fee_act, 0)::DECIMAL(18, 4) AS alloc_service_fee_act,
       coalesce(fee * insurance, 0)::DECIMAL(18, 4) AS alloc_insurance,
       coalesce(fee * difference, 0)::DECIMAL(18, 4) AS alloc_difference,
       coalesce(fee * success_difference, 0)::DECIMAL(18, 4) AS alloc_success_difference,
       coalesce(fee * coupon, 0)::DECIMAL(18, 4) AS alloc_coupon,
       coalesce(fee * discount, 0)::DECIMAL(18, 4) AS alloc_discount,
       coalesce(fee * deposit, 0)::DECIMAL(18, 4) AS alloc_deposit,
       coalesce(fee * act_deposit, 0)::DECIMAL(18, 4) AS alloc_act_deposit,
       coalesce(if(coalesce(use_volume_weight, 0) = 0, wt * act_weight, 0), 0)::DECIMAL(18, 4) AS line_wt,
       coalesce(if(use_volume_weight = 1, vol * act_weight, 0), 0)::DECIMAL(18, 4) AS line_vol_wt
FROM rated LEFT JOIN parcels ON package_no = pkg_latest_no

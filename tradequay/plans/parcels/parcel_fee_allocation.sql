-- Decimal division is inexact here, so a share is cut to five places in integers and then rounded to four.
WITH valued AS (
    SELECT item_no,
           package_nos[-1] AS pkg_no,
           coalesce(trim(pkg_no, ' ') <> '' AND pkg_no <> '-99', false) AS packed,
           coalesce(round(write_price, 4) * nums * 10000, 0)::HUGEINT AS units
    FROM order_lines
), rated AS (
    SELECT *,
           count(*) OVER parcel AS n,
           item_no = max(item_no) OVER parcel AS is_last,
           round((100000 // n) * 0.00001, 4) AS even,
           round((units * 100000 // nullif(sum(units) OVER parcel, 0))::BIGINT * 0.00001, 4) AS by_value,
           if(packed, coalesce(by_value, if(is_last, 1 - even * (n - 1), even)), 0)::DECIMAL(28, 4) AS rate
    FROM valued
    WINDOW parcel AS (PARTITION BY pkg_no)
), parts AS (
    SELECT item_no, pkg_no, rate, is_last, name,
           if(packed, coalesce(amount, 0), 0) AS whole, round(rate * whole, 4) AS part
    FROM (FROM rated LEFT JOIN parcels ON package_no = pkg_no)
    UNPIVOT INCLUDE NULLS (amount FOR name IN (
        total_amount_pre, total_amount_act, service_fee_pre, service_fee_act, insurance, difference,
        success_difference, coupon, discount, deposit, act_deposit))
), settled AS (
    SELECT *, (part + if(is_last, whole - sum(part) OVER (PARTITION BY pkg_no, name), 0))::DECIMAL(18, 4) AS given
    FROM parts
)
SELECT item_no, pkg_no, rate::DECIMAL(18, 4) AS fee_alloc_rate,
       max(given) FILTER (name = 'total_amount_pre') AS alloc_total_amount_pre,
       max(given) FILTER (name = 'total_amount_act') AS alloc_total_amount_act,
       max(given) FILTER (name = 'service_fee_pre') AS alloc_service_fee_pre,
       max(given) FILTER (name = 'service_fee_act') AS alloc_service_fee_act,
       max(given) FILTER (name = 'insurance') AS alloc_insurance,
       max(given) FILTER (name = 'difference') AS alloc_difference,
       max(given) FILTER (name = 'success_difference') AS alloc_success_difference,
       max(given) FILTER (name = 'coupon') AS alloc_coupon,
       max(given) FILTER (name = 'discount') AS alloc_discount,
       max(given) FILTER (name = 'deposit') AS alloc_deposit,
       max(given) FILTER (name = 'act_deposit') AS alloc_act_deposit
FROM settled
GROUP BY ALL

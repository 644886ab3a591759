-- uses: site_order_snapshot
WITH packed AS (
    SELECT package_nos[-1] AS package_no, order_no, o.create_time, o.pay_time
    FROM order_lines JOIN site_order_snapshot o USING (order_no)
    WHERE trim(package_no, ' ') <> '' AND package_no <> '-99' AND trim(order_no, ' ') <> ''
)
SELECT package_no, status, send_time,
       count(DISTINCT order_no) AS ord_cnt, max(packed.create_time) AS ord_crt_time, max(pay_time) AS ord_pay_time
FROM parcels LEFT JOIN packed USING (package_no)
GROUP BY ALL

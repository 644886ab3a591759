-- uses: order_status_history, payment_facts_daily
WITH numbered AS (
    SELECT 'SITE' AS ord_src, order_no AS ord_no, change_id, pay_no FROM site_orders
    UNION ALL SELECT 'DROPSHIP', order_id::VARCHAR, change_id, pay_no FROM dropship_orders
), paid_orders AS (
    SELECT * FROM numbered WHERE trim(pay_no, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY ord_src, ord_no ORDER BY change_id DESC) = 1
), attempts AS (
    SELECT p.id, b.business_no, p.trade_amount,
           coalesce(p.trade_time, p.notify_time, b.update_time, p.update_time, p.create_time) AS pay_time
    FROM (FROM pay_records WHERE kind = 'payment') p
    LEFT JOIN (FROM pay_records WHERE kind = 'bill') b ON b.id = p.transaction_id
)
SELECT a.id AS pay_rcd_id, o.ord_src, o.ord_no, a.business_no AS pay_no, a.pay_time,
       coalesce(a.trade_amount, 0)::DECIMAL(18, 4) AS pay_amt,
       (a.id IN (SELECT pay_rcd_id FROM payment_facts_daily))::BIGINT AS is_success,
       h.version_no, h.ord_stat, h.del_flag, h.valid_from,
       CASE WHEN o.ord_no IS NULL THEN 'NO_ORDER' WHEN h.ord_no IS NULL THEN 'NO_STATE' ELSE 'FOUND' END AS outcome
FROM attempts a
LEFT JOIN paid_orders o ON o.pay_no = a.business_no
LEFT JOIN order_status_history h
    ON h.ord_src = o.ord_src AND h.ord_no = o.ord_no
   AND h.valid_from <= a.pay_time AND coalesce(h.valid_to, 'infinity') > a.pay_time

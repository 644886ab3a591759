-- uses: stream_payment_bill_match
WITH claimed AS (
    SELECT pay_no, count(*) AS n
    FROM (SELECT arg_max(pay_no, change_id) AS pay_no FROM site_orders WHERE trim(pay_no, ' ') <> '' GROUP BY order_no)
    GROUP BY pay_no
), paid AS (
    SELECT business_no AS pay_no, count(*) AS n, sum(pay_amt) AS amount
    FROM stream_payment_bill_match
    WHERE trim(business_no, ' ') <> ''
    GROUP BY business_no
)
SELECT pay_no,
       coalesce(claimed.n, 0) AS order_cnt,
       coalesce(paid.n, 0) AS payment_cnt,
       coalesce(amount, 0)::DECIMAL(28, 4) AS paid_amt,
       CASE WHEN paid.n IS NULL THEN 'NO_PAYMENT' WHEN claimed.n IS NULL THEN 'NO_ORDER'
            WHEN paid.n > 1 THEN 'REPEATED' ELSE 'MATCHED' END AS outcome
FROM claimed FULL JOIN paid USING (pay_no)

-- uses: payment_facts_daily
SELECT ds, pay_src_cd, ccy,
       count(*) AS payment_cnt,
       count(DISTINCT nullif(usr_id, -99)) AS payer_cnt,
       sum(p.ccy_amt)::DECIMAL(28, 4) AS ccy_amt,
       sum(p.pay_amt)::DECIMAL(28, 4) AS pay_amt,
       sum(p.pay_fee)::DECIMAL(28, 4) AS pay_fee,
       sum(p.ref_frz_amt)::DECIMAL(28, 4) AS ref_frz_amt,
       (sum(sum(p.pay_amt)) OVER (PARTITION BY pay_src_cd, ccy ORDER BY ds))::DECIMAL(28, 4) AS pay_amt_to_date
FROM payment_facts_daily p
GROUP BY ds, pay_src_cd, ccy

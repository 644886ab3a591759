SELECT t.id AS topup_id,
       coalesce(t.trade_no, '-99') AS rechg_no,
       coalesce(p.id, -99) AS pay_rcd_id,
       coalesce(b.id, -99) AS txn_id,
       coalesce(t.user_id, b.user_id, p.user_id, -99) AS usr_id,
       upper(coalesce(t.pay_way, p.pay_way, 'UNKNOWN')) AS pay_mtd_cd,
       upper(coalesce(p.currency, 'UNKNOWN')) AS ccy,
       coalesce(t.amount, 0) AS rechg_amt,
       coalesce(t.trade_amount, 0) AS rechg_actl_amt,
       coalesce(p.fee, 0) AS pay_fee,
       coalesce(b.status, -1) AS txn_stat,
       t.notify_time AS rechg_time,
       strftime(t.notify_time, '%Y%m%d') AS ds
FROM pay_records t
LEFT JOIN pay_records p ON p.kind = 'payment' AND p.trade_no = t.trade_no
LEFT JOIN pay_records b ON b.kind = 'bill' AND b.id = p.transaction_id
WHERE t.kind = 'topup' AND t.status = 1 AND t.notify_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY p.id DESC) = 1

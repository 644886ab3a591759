SELECT p.id AS pay_rcd_id,
       b.id AS txn_id,
       coalesce(p.user_id, b.user_id, -99) AS usr_id,
       CASE WHEN upper(p.pay_way) = 'BALANCE' THEN 'BALANCE'
            WHEN p.trade_no IN (SELECT trade_no FROM pay_records WHERE kind = 'topup' AND status = 1) THEN 'RECHG'
            WHEN p.pay_way IS NOT NULL THEN 'THIRD' ELSE 'UNKNOWN' END AS pay_src_cd,
       coalesce(upper(p.pay_way), 'UNKNOWN') AS pay_mtd_cd,
       coalesce(upper(p.currency), 'UNKNOWN') AS ccy,
       coalesce(p.amount, 0) AS ccy_amt,
       coalesce(p.trade_amount, 0) AS pay_amt,
       coalesce(p.fee, 0) AS pay_fee,
       coalesce(list_sum(p.refund_freezes), 0)::DECIMAL(18, 4) AS ref_frz_amt,
       coalesce(p.trade_time, p.notify_time, b.update_time, p.update_time, p.create_time) AS pay_time,
       strftime(pay_time, '%Y%m%d') AS ds
FROM pay_records p JOIN pay_records b ON b.id = p.transaction_id
WHERE p.kind = 'payment' AND b.kind = 'bill' AND b.record_type = 1 AND b.status = 3 AND pay_time IS NOT NULL

SELECT p.id AS pay_rcd_id,
       b.id AS txn_id,
       b.business_no,
       coalesce(p.user_id, b.user_id, -99) AS usr_id,
       coalesce(p.trade_amount, 0) AS pay_amt,
       coalesce(p.trade_time, p.notify_time, b.update_time, p.update_time, p.create_time) AS pay_time
FROM pay_records p JOIN pay_records b ON b.id = p.transaction_id
WHERE p.kind = 'payment' AND b.kind = 'bill' AND b.record_type = 1 AND b.status = 3

-- uses: current_site_orders, payment_facts_daily, topup_facts_daily
SELECT user_id,
       (SELECT count(*) FROM current_site_orders o WHERE o.user_id = m.user_id) AS order_cnt,
       (SELECT min(create_time) FROM current_site_orders o WHERE o.user_id = m.user_id) AS first_order_time,
       (SELECT max(create_time) FROM current_site_orders o WHERE o.user_id = m.user_id) AS last_order_time,
       (SELECT count(*) FROM parcels p WHERE p.user_id = m.user_id) AS parcel_cnt,
       (SELECT coalesce(sum(total_amount_pre), 0) FROM parcels p WHERE p.user_id = m.user_id)::DECIMAL(28, 4)
           AS parcel_fee,
       (SELECT coalesce(sum(p.pay_amt), 0) FROM payment_facts_daily p
        WHERE usr_id = m.user_id AND pay_src_cd <> 'RECHG')::DECIMAL(28, 4) AS pay_amt,
       (SELECT coalesce(sum(t.rechg_amt), 0) FROM topup_facts_daily t WHERE usr_id = m.user_id)::DECIMAL(28, 4)
           AS rechg_amt
FROM members m

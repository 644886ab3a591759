-- uses: line_milestones_daily, current_site_orders
SELECT coalesce(storage_no, -99) AS wh_id, stage,
       (date_diff('microsecond', opened, closed) // 3600000 * 0.001)::DECIMAL(18, 2) AS hours
FROM order_lines
JOIN line_milestones_daily ON ord_line_no = item_no
LEFT JOIN current_site_orders USING (order_no),
LATERAL (VALUES ('PURCHASE', ord_pay_time, pur_time), ('INBOUND', pur_time, wh_stock_in_time),
                ('OUTBOUND', wh_stock_in_time, snd_ovs_time), ('DELIVERY', snd_ovs_time, rcv_time))
    AS stages(stage, opened, closed)
WHERE opened <= closed

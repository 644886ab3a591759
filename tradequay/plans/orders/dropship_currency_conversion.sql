-- uses: dropship_order_snapshot, exchange_rate_dimension
SELECT id, upper(coalesce(l.outer_currency, o.outer_currency)) AS ccy, outer_amount, pref_rate,
       (coalesce(outer_amount, 0)::DECIMAL(28, 4) * pref_rate)::DECIMAL(18, 4) AS ds_item_amt_cny
FROM dropship_lines l
LEFT JOIN dropship_order_snapshot o USING (order_id)
LEFT JOIN exchange_rate_dimension ON ccy_cd = upper(coalesce(l.outer_currency, o.outer_currency))

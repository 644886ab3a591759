-- uses: user_dimension, store_dimension, site_line_snapshot, payment_facts_daily, topup_facts_daily
-- uses: behavior_events_daily, order_line_reconciliation, stuck_parcels
WITH totals(table_name, row_cnt, total) AS (
    SELECT 'user_dimension', count(*), sum(usr_stat)::DECIMAL(28, 4) FROM user_dimension
    UNION ALL SELECT 'category_dimension', count(*), sum(is_leaf)::BIGINT FROM category_dimension
    UNION ALL SELECT 'store_dimension', count(*), sum(in_feed)::BIGINT FROM store_dimension
    UNION ALL SELECT 'site_order_snapshot', count(*), sum(itm_ord_amt) FROM site_order_snapshot
    UNION ALL SELECT 'site_line_snapshot', count(*), sum(nums)::BIGINT FROM site_line_snapshot
    UNION ALL SELECT 'dropship_order_snapshot', count(*), sum(purchase_amount) FROM dropship_order_snapshot
    UNION ALL SELECT 'dropship_line_snapshot', count(*), sum(purchase_amount) FROM dropship_line_snapshot
    UNION ALL SELECT 'parcel_snapshot', count(*), sum(pkg_item_amt) FROM parcel_snapshot
    UNION ALL SELECT 'payment_facts_daily', count(*), sum(pay_amt) FROM payment_facts_daily
    UNION ALL SELECT 'topup_facts_daily', count(*), sum(rechg_amt) FROM topup_facts_daily
    UNION ALL SELECT 'behavior_events_daily', count(*), sum(engage_time_ms)::BIGINT FROM behavior_events_daily
    UNION ALL SELECT 'site_line_gmv', count(*), sum(tot_gmv) FROM site_line_gmv
    UNION ALL SELECT 'dropship_line_gmv', count(*), sum(tot_gmv) FROM dropship_line_gmv
    UNION ALL SELECT 'order_line_reconciliation', count(*), sum(tot_gmv) FROM order_line_reconciliation
    UNION ALL SELECT 'stuck_parcels', count(*), sum(trk_cnt)::BIGINT FROM stuck_parcels
)
SELECT table_name, row_cnt, coalesce(total, 0)::DECIMAL(28, 4) AS control_total FROM totals

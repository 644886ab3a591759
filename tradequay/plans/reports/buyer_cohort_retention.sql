-- uses: site_order_snapshot, site_line_gmv
WITH bought AS (
    SELECT o.user_id, date_trunc('month', o.pay_time) AS paid_month, sum(g.tot_gmv) AS gmv
    FROM site_order_snapshot o
    JOIN order_lines l ON l.order_no = o.order_no
    JOIN site_line_gmv g ON g.item_no = l.item_no
    WHERE o.user_id IS NOT NULL AND o.pay_time < TIMESTAMP '2026-07-14'
    GROUP BY o.order_no, o.user_id, o.pay_time
    HAVING min(g.is_gmv_abn) = 0
), followed AS (
    SELECT *, min(paid_month) OVER (PARTITION BY user_id) AS cohort FROM bought
), calendar AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(cohort, TIMESTAMP '2026-07-13', INTERVAL 1 MONTH)) AS paid_month
    FROM followed GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, paid_month) AS month_no, cohort_size,
       count(DISTINCT user_id) AS buyer_cnt, count(user_id) AS order_cnt,
       ((20000 * buyer_cnt + cohort_size) // (2 * cohort_size) * 0.0001)::DECIMAL(18, 4) AS retention,
       coalesce(sum(gmv), 0)::DECIMAL(28, 4) AS tot_gmv,
       (sum(sum(gmv)) OVER (PARTITION BY cohort ORDER BY paid_month))::DECIMAL(28, 4) AS cum_gmv
FROM calendar LEFT JOIN followed USING (cohort, paid_month)
GROUP BY cohort, paid_month, cohort_size

-- uses: dropship_line_gmv
WITH months AS (
    SELECT if(trim(s.bd_usr_nm, ' ') <> '', s.bd_usr_nm, '未知') AS bd_usr_nm,
           coalesce(strftime(create_time, '%Y-%m'), 'UNKNOWN') AS line_month,
           count(*) AS line_cnt,
           count(*) FILTER (is_gmv_abn = 1) AS abnormal_cnt,
           count(DISTINCT user_id) AS merchant_cnt,
           sum(tot_gmv)::DECIMAL(28, 4) AS tot_gmv
    FROM dropship_line_gmv JOIN dropship_line_snapshot s USING (id) JOIN dropship_lines USING (id)
    GROUP BY 1, 2
)
SELECT *,
       (coalesce((tot_gmv * 1000000000)::HUGEINT // nullif((sum(tot_gmv) OVER peers * 10000)::HUGEINT, 0), 0)::BIGINT
        * 0.00001)::DECIMAL(18, 4) AS month_share
FROM months
WINDOW peers AS (PARTITION BY line_month)

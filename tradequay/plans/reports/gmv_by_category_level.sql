-- uses: site_line_gmv
WITH counted AS (
    SELECT tot_gmv,
           if(ctgy_id IS NULL, [-99], [lvl1_ctgy_id, lvl2_ctgy_id, lvl3_ctgy_id, lvl4_ctgy_id]) AS ids,
           unnest(generate_series(0, coalesce(ctgy_lvl, 1))) AS depth
    FROM site_line_gmv g JOIN order_lines USING (item_no)
    LEFT JOIN (SELECT * EXCLUDE lvl1_ctgy_id FROM category_dimension) ON ctgy_id = category_id
), totals AS (
    SELECT ids[:depth] AS path, count(*) AS line_cnt, sum(tot_gmv) AS gmv FROM counted GROUP BY 1
)
SELECT c.path[-1] AS ctgy_id, len(c.path) AS ctgy_lvl, c.line_cnt, c.gmv::DECIMAL(28, 4) AS tot_gmv,
       (coalesce((c.gmv * 1000000000)::HUGEINT // nullif((p.gmv * 10000)::HUGEINT, 0), 0)::BIGINT
        * 0.00001)::DECIMAL(18, 4) AS parent_share
FROM totals c JOIN totals p ON p.path = c.path[:len(c.path) - 1]
WHERE len(c.path) > 0

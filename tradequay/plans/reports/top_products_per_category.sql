-- uses: category_dimension
WITH sales AS (
    SELECT lvl1_ctgy_id,
           coalesce(nullif(try_cast(extend_field AS JSON) ->> 'siteGoodsId', ''), goods_id) AS product,
           coalesce(sum(nums), 0)::BIGINT AS units,
           count(*) AS line_cnt
    FROM order_lines JOIN category_dimension ON ctgy_id = category_id
    WHERE coalesce(goods_status, 0) NOT IN (34, 38)
    GROUP BY 1, 2
)
SELECT lvl1_ctgy_id,
       row_number() OVER (PARTITION BY lvl1_ctgy_id ORDER BY units DESC, line_cnt DESC, product) AS place,
       product AS goods_id, units, line_cnt
FROM sales
WHERE product <> ''
QUALIFY place <= 10

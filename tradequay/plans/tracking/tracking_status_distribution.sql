-- uses: tracking_points
SELECT CASE WHEN pkg_stat BETWEEN 0 AND 9
            THEN ['待处理', '处理中', '出库中', '已出库', '已打包', '已称重', '已打印运单号', '已验证', '已交接', '已发货'][pkg_stat + 1]
            WHEN pkg_stat = 20 THEN '确认收货' WHEN pkg_stat IS NOT NULL THEN '未知' END AS pkg_stat_nm,
       count(DISTINCT express_no) AS tracking_cnt,
       count(*) AS node_cnt,
       row_number() OVER (ORDER BY tracking_cnt DESC, pkg_stat_nm NULLS FIRST) AS place
FROM tracking_points
GROUP BY pkg_stat_nm

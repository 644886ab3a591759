-- uses: operation_log_daily
SELECT ord_line_no,
       max(crt_time) FILTER (op_type_cn = '订单提交') AS ord_submit_time,
       max(crt_time) FILTER (op_type_cn = '待支付') AS pend_pay_time,
       max(crt_time) FILTER (op_type_cn = '已支付') AS ord_pay_time,
       max(crt_time) FILTER (op_type_cn = '处理中') AS proc_time,
       max(crt_time) FILTER (op_type_cn = '已订购') AS pur_time,
       max(crt_time) FILTER (op_type_cn IN ('已发货', '批量已发货')) AS snd_time,
       max(crt_time) FILTER (op_type_cn = '已签收') AS sign_time,
       max(crt_time) FILTER (op_type_cn = '已到货') AS arv_time,
       max(crt_time) FILTER (op_type_cn IN ('仓库已入库', '系统入库')) AS wh_stock_in_time,
       max(crt_time) FILTER (op_type_cn = '等待出库') AS pend_ob_time,
       max(crt_time) FILTER (op_type_cn = '正在出库中') AS ob_ing_time,
       max(crt_time) FILTER (op_type_cn = '出库打包完毕') AS pkg_cmpl_time,
       max(crt_time) FILTER (op_type_cn = '已寄送海外') AS snd_ovs_time,
       max(crt_time) FILTER (op_type_cn = '已收到货') AS rcv_time,
       max(crt_time) FILTER (op_type_cn = '取消订购') AS ord_cxl_time,
       max(crt_time) FILTER (op_type_cn = '申请退货') AS rtn_req_time,
       max(crt_time) FILTER (op_type_cn = '退货完成') AS rtn_cmpl_time,
       max(crt_time) FILTER (op_type_cn = '订单退款') AS ord_ref_time
FROM operation_log_daily
WHERE crt_time < TIMESTAMP '2026-07-14'
GROUP BY ord_line_no

"""Order line lifecycle milestones: each timestamp column maps to the operation labels that populate it."""

# The standard flow from order submission to receipt or refund.
KEY_MILESTONES = {
    "ord_submit_time": ("订单提交",),
    "pend_pay_time": ("待支付",),
    "ord_pay_time": ("已支付",),
    "proc_time": ("处理中",),
    "pur_time": ("已订购",),
    "snd_time": ("已发货", "批量已发货"),
    "sign_time": ("已签收",),
    "arv_time": ("已到货",),
    "wh_stock_in_time": ("仓库已入库", "系统入库"),
    "pend_ob_time": ("等待出库",),
    "ob_ing_time": ("正在出库中",),
    "pkg_cmpl_time": ("出库打包完毕",),
    "snd_ovs_time": ("已寄送海外",),
    "rcv_time": ("已收到货",),
    "ord_cxl_time": ("取消订购",),
    "rtn_req_time": ("申请退货",),
    "rtn_cmpl_time": ("退货完成",),
    "ord_ref_time": ("订单退款",),
}

# Every operation that the order system logs.
ALL_MILESTONES = {
    **KEY_MILESTONES,
    "pre_ord_time": ("预定购",),
    "ctgy_upd_time": ("修改分类",),
    "wh_wt_upd_time": ("仓库修改重量",),
    "ml_lmt_upd_time": ("修改邮限",),
    "bin_upd_time": ("修改库位号",),
    "ord_revoke_time": ("撤销订单",),
    "bnm_pre_ord_time": ("巴拿马预定购",),
    "bnm_pend_pay_time": ("巴拿马待支付",),
    "dry_ob_time": ("预演出库",),
    "pend_gen_time": ("待生成",),
    "ref_aud_pass_time": ("退款审核成功",),
    "pkg_cxl_time": ("取消包裹",),
    "exprs_upd_time": ("快递更新",),
    "exprs_lbl_print_time": ("打印快递单",),
    "ob_bill_print_time": ("打印出库单",),
    "rtn_exch_ob_time": ("退换货出库",),
    "pt_ord_crt_time": ("创建积分订单",),
    "rtn_proc_time": ("退货处理中",),
    "post_rchg_time": ("邮费补款",),
    "pur_wt_upd_time": ("采购员修改重量",),
    "post_rchg_cmpl_time": ("邮费补款完成",),
    "pend_cfm_time": ("待确认",),
    "cfm_time": ("已确认",),
    "item_splt_time": ("拆分商品",),
    "tag_opt_time": ("标签操作",),
    "item_attr_upd_time": ("抓取修改商品属性",),
    "ntfy_send_time": ("发送通知",),
    "txn_close_time": ("交易关闭",),
    "ntfy_recall_time": ("通知撤回",),
    "dom_rtn_pkg_time": ("国内退包",),
    "risk_aud_time": ("风控审核",),
    "splt_snd_time": ("分开发货",),
    "bnm_rtn_req_time": ("巴拿马退货申请",),
    "back_sign_time": ("回到已签收",),
    "sub_ord_add_time": ("添加子订单",),
    "tmp_wh_in_time": ("临时区入库",),
    "tmp_wh_out_time": ("临时区出库",),
    "exch_proc_time": ("换货处理中",),
    "bnm_pend_gen_time": ("巴拿马待生成",),
    "pt_ord_upd_time": ("修改积分订单",),
    "bnm_txn_close_time": ("巴拿马交易关闭",),
    "exch_req_time": ("申请换货",),
    "rtn_cxl_time": ("退货取消",),
    "force_cmpl_time": ("强制完成",),
    "item_nm_url_upd_time": ("修改商品名称链接",),
    "item_drop_time": ("放弃商品",),
    "tmp_ob_time": ("临时出库",),
    "item_xtra_pay_time": ("商品补款",),
    "exch_void_time": ("换货作废",),
    "intl_rtn_pkg_time": ("国外退包",),
    "ord_ref_req_time": ("已订购申请退款",),
    "item_xtra_pay_cmpl_time": ("商品补款完成",),
    "risk_aud_cxl_time": ("取消风控审核",),
    "frz_cxl_time": ("取消冻结",),
    "exch_cxl_time": ("换货取消",),
    "txn_id_upd_time": ("修改交易号",),
    "back_proc_time": ("回到处理中",),
    "sign_not_snd_time": ("已签收未发货",),
    "ord_dstry_time": ("销毁订单",),
    "pur_ntfy_time": ("采购提醒",),
    "pur_stk_in_time": ("采购员已入库",),
    "back_rtn_proc_time": ("回到退货处理中",),
    "vrtl_rtn_proc_time": ("虚拟退货处理中",),
    "plat_item_after_sale_time": ("平台商品售后",),
    "stat_upd_time": ("修改状态",),
    "stor_ext_time": ("延长存放时间",),
    "pt_ord_clct_time": ("领取积分订单",),
    "tsfr_cmpl_time": ("转移完成",),
    "item_xtra_pay_cxl_time": ("取消商品补款",),
    "ref_aud_fail_time": ("退款审核失败",),
    "item_after_sale_time": ("商品售后",),
    "post_rchg_cxl_time": ("取消邮费补款",),
    "rtn_exch_type_upd_time": ("修改退换货类型",),
    "ord_void_time": ("作废订单",),
    "overdue_ord_time": ("超期订单",),
    "wh_sign_stat_upd_time": ("仓库修改签收状态",),
    "back_snd_time": ("回到已发货",),
    "back_ord_time": ("回到已订购",),
    "qty_upd_time": ("修改数量",),
    "tsfr_init_time": ("发起转单",),
    "tsfr_succ_time": ("转单成功",),
    "rtn_pkg_void_time": ("退包作废",),
    "pre_pay_cmpl_time": ("预定补款完成",),
    "pre_pay_time": ("预定补款",),
    "cart_add_unord_time": ("添加购物车未订购",),
    "rjt_sign_time": ("设置拒签",),
    "manual_item_attr_upd_time": ("手动修改商品属性",),
    "back_exch_proc_time": ("回到换货处理中",),
}

# Reaching any of these milestones marks an order line as abnormal. A cancellation alone does not.
RETURN_MILESTONES = ("rtn_req_time", "rtn_cmpl_time", "ord_ref_time")

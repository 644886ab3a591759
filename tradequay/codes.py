"""Reference codes from the source systems: status labels, operation labels and abnormal statuses."""

SITE_ORDER_STATUS = {
    0: "待付款",
    1: "待接单",
    2: "处理中",
    3: "转单中",
    4: "取消订购",
    5: "邮费补款",
    6: "风控中",
    7: "撤单退款",
    8: "支付中",
    9: "已完成",
}

SITE_LINE_STATUS = {
    -2: "支付中",
    -1: "待支付",
    0: "待接单",
    2: "待补款",
    5: "已发货",
    6: "分开发货",
    8: "已签收",
    9: "已到货",
    10: "已入库",
    11: "作废",
    12: "销毁",
    14: "待确认",
    16: "退货等待中",
    17: "换货等待中",
    18: "退货处理中",
    19: "换货处理中",
    20: "退货完成",
    21: "换货作废",
    22: "已订购",
    23: "处理中",
    24: "取消订购",
    25: "异常订单",
    26: "退货等待退款",
    27: "换货等待卖家发货",
    28: "出库中",
    29: "出库打包完毕",
    30: "寄送海外",
    31: "已收到货",
    33: "风控审核",
    34: "已撤单",
    35: "冻结列表",
    36: "预定补款",
    37: "等待出库",
    38: "退款审核中",
    39: "拒签商品",
    40: "拒签完成",
    41: "异常未入",
    42: "异常已入",
    45: "已签收待处理",
    46: "巴拿马待生成",
    47: "巴拿马待支付",
    49: "放弃商品",
    50: "强制完成",
    51: "等待卖家同意退货",
    52: "等待卖家同意换货",
    53: "退包作废",
    54: "1688待生成",
    55: "1688待支付",
    58: "仓库处理中",
}
UNKNOWN_LINE_STATUS = "未知状态"

# Shared by drop-ship orders and their lines. Status 9 means cancelled here, but completed for site orders.
DROPSHIP_STATUS = {
    1: "待处理",
    2: "待支付",
    3: "备货中",
    4: "待发货",
    5: "待送达",
    6: "已完结",
    9: "已取消",
    10: "已退款",
    11: "已失效",
}

PARCEL_STATUS = {
    0: "待处理",
    1: "处理中",
    2: "出库中",
    3: "已出库",
    4: "已打包",
    5: "已称重",
    6: "已打印运单号",
    7: "已验证",
    8: "已交接",
    9: "已发货",
    20: "确认收货",
}
PARCEL_SHIPPED = 9
PARCEL_RECEIVED = 20

PARCEL_PAY_STATUS = {
    0: "待付款",
    1: "处理中",
    2: "已支付",
    3: "已通知",
    4: "已退款",
    5: "失败",
    6: "已取消",
}
PARCEL_RETURN_STATUS = {
    0: "正常包裹",
    1: "国内退包",
    2: "国外退包",
    3: "取消包裹",
    4: "包裹待补款",
}

GENDER = {0: "男", 1: "女"}
CURATION_LEVEL = {50: "S", 40: "A", 30: "B", 20: "C"}

# Cancelled, refunded, returned, exchanged or on-hold statuses. Lines with these statuses are excluded from GMV.
ABNORMAL_SITE_ORDER = (4, 6, 7)
ABNORMAL_SITE_LINE = (
    11,
    12,
    16,
    17,
    18,
    19,
    20,
    21,
    24,
    25,
    26,
    27,
    33,
    34,
    35,
    38,
    39,
    40,
    41,
    42,
    49,
    50,
    51,
    52,
    53,
)
ABNORMAL_DROPSHIP = (9, 10, 11)
ABNORMAL_PARCEL_PAYMENT = (4, 5, 6)
ABNORMAL_PARCEL_RETURN = (1, 2, 3)

# Line statuses that reverse a sale: withdrawn, and refund under review.
WITHDRAWN_SITE_LINE = (34, 38)

# Drop-ship order types that replenish the merchant's inventory and have no shipment.
STOCKING_ORDER_TYPES = (2, 4)

# Parent IDs that identify a top-level category.
CATEGORY_ROOT_PARENTS = (0, 999999999)

"""Generate small edge-case raw tables that satisfy only the source contract: unique, non-null keys.

All other values are sampled from short lists to produce join key collisions, tied timestamps, and dangling or
cyclic references. Any column, array, array element or struct field may be null. To simulate skew, the first value
of each list is used for about a third of the rows.
All names, contact details and malformed JSON here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tests.helpers import write_source
from tradequay.sources import raw

NULL_FRACTION = 0.12
INVALID_KEYS = ["", " ", "-99"]


def _keys(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n}" for n in range(1, count + 1)] + INVALID_KEYS


IDS = list(range(1, 61))
LINE_KEYS = _keys("L", 300)
ORDER_KEYS = _keys("O", 50)
PARCEL_KEYS = _keys("P", 120)
WAYBILL_KEYS = [*_keys("W", 70), "w1", "W1 "]
GOODS_KEYS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "007",
    "S1",
    "1234567890123456789",
    "12\n",
    *INVALID_KEYS,
]
SHOP_KEYS = ["1", "2", "3", "4", "3007", ""]
CURRENCIES = ["USD", "usd", "EUR", "TRY", "try", "XXX", " USD", ""]
PLATFORMS = [
    "SHOPIFY",
    "shopify",
    "WOOCOMMERCE",
    "WooCommerce",
    "TIKTOK",
    "tiktok",
    "OTHER",
    "",
]
COUNTRIES = [
    "XA",
    " xa ",
    "XAL",
    "The Ardo",
    "ardo.",
    "Theland",
    "甲国",
    " 甲国",
    "甲国东",
    "THE",
    "OLDARDO",
    "?",
    "",
]
CATEGORY_IDS = list(range(1000, 1040))
TEXTS = ["a", "B", "b", "é", "乙", "😀", "", " ", " a ", 'say "hi", ok', "a/b"]
AMOUNTS = [
    "10",
    "0",
    "1",
    "3",
    "-3",
    "0.0001",
    "7.77775",
    "12.344949",
    "0.00005",
    "100",
    "99999.9999",
]

TIMESTAMPS = [
    datetime(2026, 7, 12, 8),
    datetime(2026, 1, 13, 23, 59, 59, 999999),
    datetime(2026, 1, 14),
    datetime(2026, 5, 13, 23, 59, 59, 999999),
    datetime(2026, 5, 14),
    datetime(2026, 5, 15),
    *(datetime(2026, 7, day) for day in range(8, 15)),
    *(datetime(2026, 7, day, 16, 48, 0, 500) for day in range(8, 14)),
    datetime(2026, 7, 13, 23, 52, 48),
    datetime(2026, 7, 13, 23, 59, 59, 999999),
    datetime(2026, 7, 14, 2),
]
NOON_MICROS = (datetime(2026, 7, 10, 12) - datetime(1970, 1, 1)) // timedelta(
    microseconds=1
)
HALF_HOUR_MICROS = 1_800_000_000
EPOCH_MICROS = [
    NOON_MICROS + slot * HALF_HOUR_MICROS + offset
    for slot in (0, 1, 2, 4, 5, 24, 400)
    for offset in (0, 1, 999_999)
]

SCAN_TEXTS = [
    "In transit",
    " In \t\n transit\x0b",
    "in transit",
    "已到站",
    "",
    "  ",
    "Signed by Jo Doe, mail jo@example.com1x@example.org",
    "SIGNED FOR BY A. O'Neil-Smith; Received By Al",
    "Consignee - Kim Lo, RECIPIENT：Bo, receiver: x",
    "call +1 202 555 0100",
    "call +1 202 555 0199",
    "waybill 12345678901234567890",
    "Delivery Address: 1 Made Up Row, address-unknown place",
    "left at 12 Invented St",
    "left at 12 Invented St ",
    "签收人：某某 联系人某甲某 姓名-乙·丙 收件人 丁丁",
    "详细地址：虚构路一号，某省虚构市假街道东12号又某区某路十号",
]

VALUES_BY_COLUMN = {
    "user_id": [*IDS, 999, -99],
    "promoter_id": [*IDS, 999],
    "order_id": IDS,
    "plugin_line_id": list(range(1, 200)),
    "transaction_id": list(range(1, 130)),
    "order_no": ORDER_KEYS,
    "item_no": LINE_KEYS,
    "parent_no": ["", *LINE_KEYS[:40], "gone"],
    "package_no": PARCEL_KEYS,
    "package_nos": [*PARCEL_KEYS, "gone"],
    "pkg_no": ["", *PARCEL_KEYS[:15], *INVALID_KEYS],
    "trk_no": ["", *WAYBILL_KEYS[5:15], *INVALID_KEYS],
    "express_no": WAYBILL_KEYS,
    "goods_id": GOODS_KEYS,
    "item_id": GOODS_KEYS,
    "outer_goods_id": GOODS_KEYS,
    "order_lines.sku_id": GOODS_KEYS,
    "order_operations.item_id": LINE_KEYS,
    "category_id": [*CATEGORY_IDS, 5],
    "storage_no": [3000, 3001, 3002, 1000],
    "storage_id": [3000, 3001, 3002, 1000],
    "level_id": [4000, 4001, 3000],
    "shop_id": SHOP_KEYS,
    "outer_shop_id": SHOP_KEYS,
    "service_code": ["A", "B", ""],
    "shop_type": PLATFORMS,
    "channel": PLATFORMS,
    "platform": PLATFORMS,
    "shop_name": ["Shop", "demo store", "Demo Store", ""],
    "shop_url": [
        "a.example",
        "HTTP://B.example//",
        "https://c.example/?to=http://d",
        "httpstore.example",
        "/",
        "",
    ],
    "email": [
        "a@example.com",
        "a@staff.example",
        "a@Staff.example",
        "b@platform.example",
        "",
    ],
    "currency": CURRENCIES,
    "outer_currency": CURRENCIES,
    "country": COUNTRIES,
    "register_country": COUNTRIES,
    "del_flag": [0, 0, 0, 0, 1, 2],
    "status": [1, 0, 2, 3, 6, 9],
    "parcels.status": [9, 20, 20, 0, 4, 77],
    "pay_records.status": [3, 1, 1, 2],
    "record_type": [1, 1, 2],
    "order_status": [9, 1, 2, 0, 9, 4, 7],
    "order_type": [1, 1, 2, 3, 4],
    "goods_status": [31, 31, 31, 10, 22, 32, 24, 34, 38, 53, 99],
    "pay_status": [2, 2, 2, 2, 3, 4],
    "bag_status": [0, 0, 0, 0, 4, 1],
    "assemble_status": [0, 0, 1],
    "nums": [1, 2, 3, 0, -1, 1000],
    "refund_nums": [0, 0, 0, 0, 1],
    "refund_stock_nums": [0, 0, 0, -1, 1],
    "return_amount": [Decimal(0), Decimal(0), Decimal(0), Decimal(-1), Decimal(1)],
    "goods_return": [
        Decimal(0),
        Decimal(0),
        Decimal(-1),
        Decimal("0.00004"),
        Decimal("0.00005"),
    ],
    "grade": [50, 40, 30, 20, 7],
    "volume": [
        "2*3*4",
        "约 1.5*2.00005*3cm",
        "1.2.3*4*5",
        "2*3",
        "1*2*3*4",
        "2x3x4",
        ".*1*1",
        "1.*.5*3",
        "0*1*1",
        "",
    ],
    "logistic": ["Air", " Air |old", "Air｜x|y", "Sea", "|", " ", ""],
    "line_name": ["R1", "R1 | note\nmore", "R2", "｜x", ""],
    "op_type": [
        "仓库已入库",
        "系统入库：A-1",
        "x 已支付 后",
        "已订购",
        "已寄送海外",
        "已收到货",
        "批量已发货",
        "已发货",
        "仓库已入库了",
        "申请退货",
        "取消订购",
        "未知",
        "sync",
        "",
    ],
    "extend_field": [
        '{"shopName":"A","preferredAmount":1.23455}',
        '{"shopName":"","siteGoodsId":"2","preferredAmount":"2.5"}',
        '{"shopName":null,"siteGoodsId":"","preferredAmount":"n/a"}',
        '{"siteGoodsId":3,"preferredAmount":12345678901.5}',
        '{"shopName":"cut","siteGoodsId":"4","preferredAmount":5,"dataSource":"off',
        '{"shopName":"open"',
        "{'shopName':'quotes'}",
        "[]",
        "null",
        "",
    ],
    "content": [
        '{"incrementList":["10"]}',
        '{"incrementList":["11","10"]}',
        '{"incrementList":["110","11"]}',
        "{",
        "{}",
    ],
    "product_feeds.detail": [
        '{"handle":"cup","product":{"permalink":"https://a.example/cup"}}',
        '{"handle":"cup","product":"text"}',
        '{"handle":"","product":{"permalink":""}}',
        '{"handle":"cup","product":{"permalink":"https://a.example/cup"},"body":"cut',
        '{"handle":"cup","product":{"permalink":"https://a.example/cup"',
        "",
    ],
    "product_feeds.feed": ["internal", "external", "listing"],
    "data_source": ["PREFERRED", "SHOP", "shop", ""],
    "images": ['["a/1.jpg","b.jpg"]', "a.jpg, b.jpg,,", "[]", "é\\", ""],
    "ancestors": ["0,1,22,3", '["0","1","22"]', "0,1, 22", "0,1", "0,1,x", ""],
    "item_name_lang": [
        '{"ENGLISH":"Cup \\"x\\"","KOREA":"컵","DE":7}',
        '{"ES":null}',
        '{"FR":"tasse","MS":"cu',
        "",
    ],
    "pay_records.kind": ["payment", "bill", "bill", "topup"],
    "pay_way": ["CARD", "balance", "BALANCE", "card", ""],
    "trade_no": _keys("T", 25),
    "pay_no": _keys("N", 25),
    "business_no": _keys("N", 30),
    "track_points.feed": ["z1", "z2"],
    "description": SCAN_TEXTS,
    "position": ["Hub", "hub", "港", ""],
    "change_time": [
        "2026-07-12 08:00:00",
        " 2026-07-12 08:00:00 ",
        "2026-07-12 08:00:18",
        "2026-07-10 00:00:00",
        "2026-03-08 02:30:00",
        "2026-07-13 23:52:48",
        "2026-07-14 02:00:00",
        "2026-02-30 00:00:00",
        "2026-07-12 24:00:00",
        "2026-07-12T08:00:00",
        "2026-7-2 8:00:00",
        "2026-07-12 08:00:00\n",
        "0000-00-00 00:00:00",
        "",
    ],
    "pick_time": [NOON_MICROS // 1000 + 999, 1999, 0, -1],
    "delivery_time": [0, -1, 0, NOON_MICROS // 1000 + 1],
    "register_ip": [
        "8.0.0.1",
        " 8.0.0.1",
        "008.0.0.1",
        *(f"8.0.{n}.{n * 7}" for n in range(0, 36, 3)),
        "9.1.1.1",
        "255.255.255.255",
        "10.x",
        "100.63.0.1",
        "100.127.0.1",
        "172.32.0.1",
        "::1",
        "2001:db8::1",
        "8.0.0.256",
        "8.0.0",
        "8.0.0.1\n",
        '"8",\t乙 \\',
        " ",
        "",
    ],
    "event_date": ["20260712", "20260710", "20260713", "20260714"],
    "event_timestamp": [*EPOCH_MICROS, 0, -1],
    "set_timestamp_micros": EPOCH_MICROS,
    "event_name": [
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchase",
        "page_view",
        "screen_view",
        "Purchase",
        "",
    ],
    "user_pseudo_id": _keys("d", 60),
    "app_events.transaction_id": TEXTS,
    "app_events.user_id": [""] * 150 + _keys("d", 40),
    "key": [
        "ga_session_id",
        "session_engaged",
        "engagement_time_msec",
        "page_title",
        "firebase_screen",
        "user_id",
    ],
    "string_value": ["1", "0", " 1", "home", '页 "x"\n', ""],
}

LOOKUP_VALUES = {
    "status": ["0", "1", "2", "-2", " 1", "1.0", "1\n", "on", ""],
    "code": ["A", "B", "a", ""],
    "attrs": [
        '{"capacity":7,"capacity_use":"8","in_bloc":1,"region":"North","is_default":true,"dict_value":3}',
        '{"capacity":7.5,"capacity_use":-2,"in_bloc":0,"is_default":"Yes","weight_min":"1.00005","fee_first":2.5}',
        '{"capacity":"n/a","is_default":" y","weight_max":"","declare_mode":" ","independent_config":"{\\"a\\":1}"}',
        '{"capacity":7,"is_default":1,"region":"cut',
        " ",
        "",
    ],
}

# Lookup kind -> (first id, row count, kind-specific value overrides).
LOOKUP_KINDS = {
    "category": (1000, 40, {"parent_id": [0, 999999999, 5, *CATEGORY_IDS[:25]]}),
    "country": (
        2000,
        10,
        {
            "code": ["XA", " xb", "XC", "XD", ""],
            "code3": ["XAL", "XA", "xbm"],
            "name_en": ["The Ardo", "Ardo", "Theland", "XA", "The", ""],
            "name": ["甲国", "甲国东", "乙国 ", "丙", ""],
            "aliases": ["OLDARDO", "oldardo", "?", ""],
        },
    ),
    "province": (
        2500,
        5,
        {
            "code": ["XC", ""],
            "name": ["江", "河", ""],
            "aliases": ["江省", "江", "河省", ""],
        },
    ),
    "warehouse": (3000, 12, {}),
    "member_level": (4000, 3, {}),
    "fx_rate": (
        5000,
        12,
        {
            "code": CURRENCIES,
            **dict.fromkeys(
                ["public_fx_rate", "follow_rate"], [Decimal(0), Decimal("7.123455")]
            ),
        },
    ),
    "ip_range": (
        6000,
        60,
        {
            "start_ip": [8 << 24, -5, *((8 << 24) + 700 * n for n in range(12))],
            "end_ip": [
                *((8 << 24) + 900 * n + 1 for n in range(12)),
                (9 << 24) + 70000,
            ],
            "location": [
                "江省港市",
                "甲国东北州",
                " 甲国 ",
                "甲国江省江省",
                "乙国 丙",
                "丙",
                "河省",
                "IANA",
                "保留地址",
                "无",
                "",
            ],
            "detail": ["镇", " 镇 ", "某电信", "Some Cloud", "dns", " "],
        },
    ),
    "dict_entry": (7000, 20, {}),
    "route": (7100, 5, {}),
    "route_tariff": (7200, 20, {"parent_id": [2000, 2001, 1000]}),
    "fulfilment_service": (7300, 8, {}),
    "pay_channel": (7400, 8, {}),
    "supplier_shop": (7500, 12, {}),
}

NON_NULL_COLUMNS = {
    "site_orders.order_no",
    "dropship_orders.order_id",
    "app_events.event_date",
}
NON_NULL_COLUMNS |= {"track_points.feed", "product_feeds.feed", "pay_records.kind"}


def _sample_value(
    rng: random.Random, table: str, name: str, dtype: DataType, value_pools: dict
):
    if f"{table}.{name}" not in NON_NULL_COLUMNS and rng.random() < NULL_FRACTION:
        return None
    if isinstance(dtype, ArrayType):
        return [
            _sample_value(rng, table, name, dtype.elementType, value_pools)
            for _ in range(rng.choice([0, 1, 1, 2, 4]))
        ]
    if isinstance(dtype, StructType):
        return {
            field.name: _sample_value(
                rng, table, field.name, field.dataType, value_pools
            )
            for field in dtype
        }
    choices = (
        value_pools.get(f"{table}.{name}")
        or value_pools.get(name)
        or _default_values_for_type(dtype)
    )
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _default_values_for_type(dtype: DataType) -> list:
    if isinstance(dtype, DecimalType):
        return [round(Decimal(amount), dtype.scale) for amount in AMOUNTS]
    return {
        StringType(): TEXTS,
        LongType(): [0, 1, 2],
        DoubleType(): [1.5, 0.0, -2.25],
    }.get(dtype, TIMESTAMPS)


def _rows(
    rng: random.Random, source: raw.Source, key_rows: list[dict], value_pools: dict
) -> list[dict]:
    schema = StructType.fromDDL(source.schema)
    return [
        {
            f.name: _sample_value(rng, source.name, f.name, f.dataType, value_pools)
            for f in schema
        }
        | row
        for row in key_rows
    ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    key_rows_by_source = {
        raw.SITE_ORDERS: [{"change_id": n} for n in range(300)],
        raw.ORDER_LINES: [{"item_no": line} for line in LINE_KEYS],
        raw.ORDER_OPERATIONS: [{"id": n} for n in range(1200)],
        raw.DROPSHIP_ORDERS: [{"change_id": n} for n in range(250)],
        raw.DROPSHIP_LINES: [{"id": n} for n in range(1, 180)],
        raw.PARCELS: [{"package_no": parcel} for parcel in PARCEL_KEYS],
        raw.TRACK_POINTS: [{}] * 1500,
        raw.PAY_RECORDS: [{"id": n} for n in range(1, 250)],
        raw.MEMBERS: [{"user_id": n} for n in IDS],
        raw.PRODUCT_FEEDS: [{"id": n} for n in range(120)],
        raw.APP_EVENTS: [{}] * 500,
    }
    for source, key_rows in key_rows_by_source.items():
        rows = _rows(rng, source, key_rows, VALUES_BY_COLUMN)
        if source in (
            raw.SITE_ORDERS,
            raw.DROPSHIP_ORDERS,
            raw.TRACK_POINTS,
            raw.APP_EVENTS,
        ):
            rows += rng.choices(rows, k=40) + [rows[0]] * 30
        rng.shuffle(rows)
        write_source(folder, source, rows)

    lookup_rows = []
    for kind, (first_id, count, value_overrides) in LOOKUP_KINDS.items():
        key_rows = [{"id": first_id + n, "kind": kind} for n in range(count)]
        lookup_rows += _rows(
            rng, raw.LOOKUP_ROWS, key_rows, LOOKUP_VALUES | value_overrides
        )
    write_source(folder, raw.LOOKUP_ROWS, lookup_rows)
    return str(folder)

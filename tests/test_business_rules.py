"""Tests for business rule edge cases, using small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from tests.helpers import (
    at,
    to_multiset,
    make_df,
    session_settings,
    make_source_df,
    write_source,
)
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING
from tradequay.plans.catalog.categories import build_categories
from tradequay.plans.catalog.listings import store_listing_dimension
from tradequay.plans.catalog.products import product_dimension
from tradequay.plans.catalog.search import product_search_index, trending_product_pool
from tradequay.plans.clickstream.usage import purchase_funnel, session_summary
from tradequay.plans.lookups.countries import build_countries, with_destination
from tradequay.plans.lookups.exchange_rates import build_exchange_rates
from tradequay.plans.marts.gmv import order_line_reconciliation
from tradequay.plans.marts.stuck import (
    stuck_parcel_scans,
    stuck_parcel_worklist,
    stuck_parcels,
)
from tradequay.plans.members.locations import build_range_places
from tradequay.plans.members.stores import store_dimension
from tradequay.plans.members.users import user_dimension
from tradequay.plans.orders.dropship import DROPSHIP_LINE_SNAPSHOT
from tradequay.plans.orders.operations import line_milestones_initial
from tradequay.plans.orders.site import SITE_LINE_SNAPSHOT
from tradequay.plans.parcels.allocation import dropship_parcel_fees
from tradequay.plans.payments.facts import topup_facts_daily
from tradequay.plans.payments.order_states import order_state_at_payment
from tradequay.plans.reports.backlog import warehouse_backlog_daily
from tradequay.plans.reports.campaigns import order_campaign_attribution
from tradequay.plans.reports.cohorts import buyer_cohort_retention
from tradequay.plans.reports.sales import account_manager_gmv
from tradequay.plans.runs import StandaloneRun
from tradequay.plans.tracking.profiles import tracking_feed_day_profile
from tradequay.plans.tracking.study import choose_waybills
from tradequay.sources import raw


@pytest.fixture
def sources(spark, tmp_path):
    """Return a function that writes all raw tables (empty unless rows are given) and returns their directory."""

    def write_sources(**rows_by_table: list[dict]) -> str:
        for source in raw.TABLES:
            write_source(tmp_path, source, rows_by_table.get(source.name, []))
        return str(tmp_path)

    return write_sources


def make_lookup_df(spark, *rows: dict):
    return make_source_df(
        spark, raw.LOOKUP_ROWS, *({"id": n, **row} for n, row in enumerate(rows, 1))
    )


def test_exchange_rate_never_falls_back_to_older_row(spark):
    rates_df = make_lookup_df(
        spark,
        {
            "code": "USD",
            "public_fx_rate": D(0),
            "follow_rate": D("7.1"),
            "rate": D("7.2"),
        },
        {"code": "TRY", "rate": D(9)},
        {"code": "try"},
        {"code": "XXX"},
    )
    expected = [
        ("USD", 1, D("7.1"), "FIN"),
        ("TRY", 3, D("0.164"), "FALLBACK"),
        ("XXX", 4, 0, "NONE"),
    ]
    assert to_multiset(build_exchange_rates(rates_df, DEFAULT_CONFIG)) == to_multiset(
        expected
    )


def test_category_with_only_dropped_children_is_not_leaf(spark):
    categories_df = make_lookup_df(
        spark, *({"parent_id": parent_id} for parent_id in (0, 1, 2, 3, 4, 77))
    )
    levels_df = build_categories(categories_df).select(
        "is_leaf", *(f"lvl{n}_ctgy_id" for n in (1, 2, 3, 4))
    )
    assert to_multiset(levels_df) == to_multiset(
        [(0, 1, 1, 1, 1), (0, 1, 2, 2, 2), (0, 1, 2, 3, 3), (0, 1, 2, 3, 4)]
    )


def test_country_code_match_takes_precedence_over_name_match(spark):
    countries_df = make_lookup_df(
        spark,
        {"code": "XB", "name_en": "X.A."},
        {
            "code": "XA",
            "code3": "XAL",
            "name_en": "Ardo Isles",
            "name": "甲国",
            "aliases": ["OLDARDO"],
        },
    )
    match_ranks = {" xa ": 1, "Xal": 2, "The Ardo-Isles": 3, " 甲国": 4, "old ardo": 5}
    input_df = make_df(
        spark, "country string", [(text,) for text in (*match_ranks, "Atlantis")]
    )
    resolved_df = with_destination(input_df, "country", build_countries(countries_df))
    expected = [
        *((text, rank, "XA") for text, rank in match_ranks.items()),
        ("Atlantis", None, "UNKNOWN"),
    ]
    assert to_multiset(
        resolved_df.select("country", "match_rank", "rcv_cntry_cd")
    ) == to_multiset(expected)


def test_ip_location_uses_longest_name_match_and_does_not_treat_providers_as_cities(
    spark,
):
    countries_df = make_lookup_df(
        spark,
        {"code": "XA", "name": "甲"},
        {"code": "XB", "name": "甲乙"},
        {"code": "XC", "name": "丙"},
    )
    provinces_df = make_lookup_df(
        spark, {"code": "XC", "name": "江", "aliases": ["江", "江省"]}
    )
    expected = {
        ("江省港市", "镇"): ("XC", "江", "港市"),
        ("江省", "Some Cloud"): ("XC", "江", "Some Cloud"),
        ("甲乙北州", "Some Cloud"): ("XB", "北州", "北州"),
        ("丙某地", "镇"): ("XC", "未知", "未知"),
        ("保留地址", "镇"): ("未知", "未知", "未知"),
    }
    ip_ranges_df = make_lookup_df(
        spark,
        *({"location": location, "detail": detail} for location, detail in expected),
    )
    location_rows = sorted(
        build_range_places(
            ip_ranges_df, countries_df, provinces_df, DEFAULT_CONFIG
        ).collect()
    )
    assert [row[1:] for row in location_rows] == list(expected.values())


def test_parcel_without_volumetric_flag_is_charged_by_weight(spark, sources):
    flags = [None, 0, 1, 2]
    source_dir = sources(
        parcels=[
            {"package_no": f"P{n}", "act_weight": D(8), "use_volume_weight": v}
            for n, v in enumerate(flags)
        ],
        dropship_orders=[
            {
                "change_id": n,
                "order_id": n,
                "create_time": at("2026-07-01"),
                "packages": [{"package_no": f"P{n}"}],
            }
            for n in range(4)
        ],
        dropship_lines=[
            {"id": n, "order_id": n, "weight": D(1), "volume": "1*1*1"}
            for n in range(4)
        ],
    )
    weights_df = dropship_parcel_fees(spark, source_dir).select(
        "id", "line_wt", "line_vol_wt"
    )
    assert to_multiset(weights_df) == to_multiset(
        [(0, 8, 0), (1, 8, 0), (2, 0, 8), (3, 0, 0)]
    )


def test_gmv_is_non_negative_excludes_refunded_and_cancelled_lines_and_prefers_merchant_amount(
    spark, sources
):
    def make_line(item_no, **overrides):
        return {
            "item_no": item_no,
            "write_price": D(10),
            "nums": 1,
            "package_nos": ["old", "P"],
            **overrides,
        }

    source_dir = sources(
        parcels=[{"package_no": "P", "total_amount_pre": D(12)}],
        order_lines=[
            make_line("discounted", discount_amount=D(12)),
            make_line("refunded"),
            make_line(
                "cancelled",
                plugin_line_id=1,
                goods_status=24,
                update_time=at("2026-07-01"),
            ),
            make_line("bought", plugin_line_id=1, update_time=at("2026-07-02")),
        ],
        order_operations=[
            {
                "id": 1,
                "item_id": "refunded",
                "op_type": "订单退款 #7",
                "create_time": at("2026-07-13 23:59"),
            },
            {
                "id": 2,
                "item_id": "discounted",
                "op_type": "订单退款",
                "create_time": at("2026-07-14"),
            },
        ],
        dropship_lines=[
            {"id": 1, "item_no": "bought", "purchase_amount": D(15)},
            {"id": 2, "purchase_amount": D(7)},
        ],
    )
    gmv_df = order_line_reconciliation(spark, source_dir).select(
        "item_no", "ds_line_id", "ord_gmv", "pkg_gmv"
    )
    expected = [
        ("discounted", None, 0, 3),
        ("refunded", None, 0, 0),
        ("bought", 1, 15, 12),
        ("cancelled", 1, 0, 0),
        (None, 2, 7, 0),
    ]
    assert to_multiset(gmv_df) == to_multiset(expected)


def test_stuck_parcels_are_evaluated_as_of_run_date_and_exclude_followed_up_parcels(
    spark, sources
):
    def make_parcel(package_no, **overrides):
        return {
            "package_no": package_no,
            "bag_status": 0,
            "create_time": at("2024-01-01"),
            **overrides,
        }

    def make_scan(change_time, description):
        return {
            "feed": "z1",
            "express_no": "W",
            "change_time": change_time,
            "description": description,
        }

    parcels = [
        make_parcel("unsent", follow_ups=[{"trk_no": "F"}]),
        make_parcel("sent", express_no="W", send_time=at("2024-01-03")),
        make_parcel("followed", express_no="F"),
        make_parcel("old", create_time=at("2023-11-03 23:59")),
    ]
    source_dir = sources(
        parcels=parcels,
        order_lines=[
            {"item_no": row["package_no"], "package_nos": [row["package_no"]]}
            for row in parcels
        ],
        order_operations=[
            {
                "id": 1,
                "item_id": "unsent",
                "op_type": "系统入库",
                "create_time": at("2024-01-01 12:00"),
            }
        ],
        track_points=[
            make_scan("soon", "later"),
            make_scan("2024-01-03 08:00:00", "left"),
        ],
    )
    expected = [
        ("unsent", "NOT_SND", D("2.5"), 0, "未知", "未知"),
        (
            "sent",
            "NOT_RCV",
            1,
            2,
            "2024-01-03 08:00:00 | 未知 | left；soon | 未知 | later",
            "left",
        ),
    ]
    assert to_multiset(
        stuck_parcels(spark, source_dir, RunConfig(date(2024, 1, 3)))
    ) == to_multiset(expected)


def test_waybill_sampling_tiers_and_quotas(spark):
    route_sizes = [1, 2, 3, 9, 10, 29, 30, 99, 100]
    waybills = [
        (f"{size}-{n:03d}", "Air", None, str(size), 20)
        for size in route_sizes
        for n in range(size)
    ]
    schema = "express_no string, exprs_nm string, line_nm string, rcv_cntry string, pkg_stat bigint"
    counts_df = (
        choose_waybills(make_df(spark, schema, waybills))
        .groupBy("rcv_cntry", "sample_level")
        .count()
    )
    tiers = {
        ("SPARSE", 1): [2, 3, 9],
        ("LOW", 1): [10, 29],
        ("MEDIUM", 2): [30, 99],
        ("HIGH", 3): [100],
    }
    assert to_multiset(counts_df) == to_multiset(
        [(str(size), *tier) for tier, sizes in tiers.items() for size in sizes]
    )


def test_dropship_allocation_uses_unrounded_volumes_at_any_magnitude(spark, sources):
    orders = [
        {"0.05*0.05*0.05": "0.4167", "0.07*0.05*0.05": "0.5833"},
        {"0.03*0.03*0.03": "1"},
        {"50000*50000*50000": "1", "1*1*1": "0"},
        {"0.1*0.1*0.3": "0.0313", "0.1*3.1*0.3": "0.9688"},
    ]
    cases = [
        (order_id, volume, D(rate))
        for order_id, rates in enumerate(orders)
        for volume, rate in rates.items()
    ]
    lines = [
        {"id": n, "order_id": order_id, "volume": volume}
        for n, (order_id, volume, _) in enumerate(cases)
    ]
    allocations = (
        dropship_parcel_fees(spark, sources(dropship_lines=lines))
        .orderBy("id")
        .collect()
    )
    assert [row.vol_alloc_rate for row in allocations] == [rate for *_, rate in cases]


def test_stuck_parcel_with_skewed_waybill_keeps_all_scans(spark, sources):
    times = [str(at("2026-07-01") + timedelta(minutes=7 * n)) for n in range(1_000)]
    hot_key_scans = [
        {"feed": "z1", "express_no": "W", "change_time": time, "position": "hub"}
        for time in reversed(times)
    ]
    source_dir = sources(
        parcels=[
            {
                "package_no": n,
                "express_no": "W",
                "bag_status": 0,
                "create_time": at("2026-07-01"),
            }
            for n in "PQ"
        ],
        order_lines=[
            {"item_no": n, "package_nos": [n[0]], "goods_status": 58}
            for n in ("P1", "P2", "Q1")
        ],
        track_points=[
            *hot_key_scans,
            *({"feed": "z2", "express_no": str(n % 500)} for n in range(2_000)),
        ],
    )
    skew_settings = {
        HOT_KEY_ROWS_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, skew_settings):
        scans_df = stuck_parcel_scans(spark, source_dir).select(
            "package_no", "trk_seq", "change_time", "is_latest"
        )
        timelines_df = stuck_parcels(spark, source_dir).select("trk_dtl")
        worklist_df = stuck_parcel_worklist(spark, source_dir).select(
            "trk_cnt", "last_trk_pos", "lines_by_status"
        )
    assert to_multiset(scans_df) == to_multiset(
        [(p, n, time, int(n == 1_000)) for p in "PQ" for n, time in enumerate(times, 1)]
    )
    assert to_multiset(timelines_df) == to_multiset(
        [("；".join(f"{time} | hub | 未知" for time in times),)] * 2
    )
    assert to_multiset(worklist_df) == to_multiset(
        [(1_000, "hub", "仓库处理中: P1,P2"), (1_000, "hub", "仓库处理中: Q1")]
    )


def test_search_index_uses_supplier_item_id_only_for_curated_products(spark, sources):
    timestamp = at("2026-07-01 08:00:00.5")
    curated_fields = {
        "feed": "internal",
        "assemble_status": 0,
        "data_source": "SHOP",
        "ancestors": "0,1,7",
        "suppliers": [
            {"provider_item_id": "old"},
            {"provider_item_id": "S", "price": D(3)},
        ],
        "curations": [{"grade": 40, "owner_name": "buyer"}],
        "pallets": [{"pallet_id": 5}],
    }
    products = [
        curated_fields | {"item_id": "A"},
        {"item_id": "A"},
        {"item_id": "B"},
        {"item_id": "C", "shop_id": "3007"},
    ]
    defaults = {
        "feed": "external",
        "shop_id": "1",
        "images": "[a,b]",
        "create_time": timestamp,
    }
    source_dir = sources(
        product_feeds=[
            defaults | {"id": n} | product for n, product in enumerate(products)
        ],
        site_orders=[
            {
                "change_id": 1,
                "order_no": "O",
                "create_time": timestamp,
                "pay_time": timestamp,
            }
        ],
        order_lines=[
            {"item_no": n, "goods_id": n, "order_no": "O", "unit_price": D(9)}
            for n in "ABC"
        ],
        order_operations=[
            {
                "id": ord(n),
                "item_id": n,
                "op_type": "系统入库",
                "create_time": timestamp,
            }
            for n in "ABC"
        ],
    )
    trending_df = trending_product_pool(spark, source_dir).select(
        "goods_id", "item_id", "price"
    )
    assert to_multiset(trending_df) == to_multiset([("A", "S", None), ("B", "B", 9)])
    columns = "item_id provider_price data_source update_time root_category_id owner_name level has_active images_json"
    assert to_multiset(
        product_search_index(spark, source_dir).select(columns.split())
    ) == to_multiset(
        [
            ("S", 3.0, "SHOP", None, "7", "buyer", 40, 1, '["a","b"]'),
            (
                "B",
                9.0,
                "OUTER",
                "2026-07-01 08:00:00",
                None,
                None,
                None,
                0,
                '["a","b"]',
            ),
        ]
    )


def test_tiktok_shop_takes_owner_and_status_only_from_registry(spark, sources):
    def make_shop(platform, name, status):
        return {
            "shop_type": platform,
            "shop_id": "1",
            "shop_name": name,
            "status": status,
        }

    members = [
        {
            "user_id": 1,
            "stores": [make_shop("shopify", "fed", 1), make_shop("TIKTOK", "fed", 1)],
        },
        {
            "user_id": 2,
            "shop_auths": [
                make_shop("SHOPIFY", "registered", 0),
                make_shop("WOOCOMMERCE", "registered", 0),
            ],
        },
    ]
    stores_df = store_dimension(spark, sources(members=members)).select(
        "shop_pltf_cd", "shop_nm", "shop_stat", "user_id"
    )
    expected = [
        ("SHOPIFY", "fed", 1, 2),
        ("TIKTOK", "fed", -1, None),
        ("WOOCOMMERCE", "registered", 0, 2),
    ]
    assert to_multiset(stores_df) == to_multiset(expected)


def test_line_facts_are_enriched_with_preferred_link_buyer_and_shop(spark, sources):
    # Synthetic member data.
    member = {"user_id": 7, "user_name": "kim", "email": "kim@shop.example"}
    source_dir = sources(
        members=[
            member
            | {
                "stores": [
                    {"shop_type": "shopify", "shop_id": "1", "shop_name": "Corner"}
                ]
            }
        ],
        site_orders=[{"change_id": 1, "order_no": "O", "user_id": 7}],
        order_lines=[
            {
                "item_no": "main",
                "order_no": "O",
                "goods_status": 56,
                "plugin_line_id": 1,
                "links": [{"src": 1}],
            },
            {
                "item_no": "managed",
                "plugin_line_id": 1,
                "links": [{"src": 2, "bd_user_name": "lee"}],
            },
        ],
        dropship_lines=[
            {"id": 1, "order_id": 9, "user_id": 7, "outer_shop_id": "1"},
            {
                "id": 2,
                "channel": "other",
                "purchases": [{"item_no": "first"}, {"item_no": "again"}],
            },
        ],
    )
    run = StandaloneRun(
        spark,
        source_dir,
        RunConfig(date(2026, 7, 13), extra_line_statuses={"56": "queued"}),
    )
    dropship_df = run.table(DROPSHIP_LINE_SNAPSHOT).select(
        "site_line_no", "shop_pltf_cd", "shop_nm", "merchant_email"
    )
    assert to_multiset(dropship_df) == to_multiset(
        [
            ("managed", "SHOPIFY", "Corner", member["email"]),
            ("again", "other", None, None),
        ]
    )
    site_row = run.table(SITE_LINE_SNAPSHOT).where("item_no = 'main'").first()
    assert (
        site_row.buyer_email,
        site_row.plugin_order_id,
        site_row.goods_status_nm,
    ) == (member["email"], 9, "queued")


def test_topup_uses_latest_payment_attempt_and_its_bill(spark, sources):
    records = [
        {
            "kind": "topup",
            "status": 1,
            "trade_no": "T",
            "notify_time": at("2026-07-02"),
        },
        {
            "kind": "topup",
            "status": 0,
            "trade_no": "T",
            "notify_time": at("2026-07-02"),
        },
        {"kind": "payment", "trade_no": "T", "pay_way": "card"},
        {
            "kind": "payment",
            "trade_no": "T",
            "pay_way": "bank",
            "transaction_id": 4,
            "user_id": 8,
        },
        {"kind": "bill", "user_id": 9, "status": 3},
    ]
    topups_df = topup_facts_daily(
        spark, sources(pay_records=[row | {"id": n} for n, row in enumerate(records)])
    )
    columns = ["topup_id", "pay_rcd_id", "usr_id", "pay_mtd_cd", "ds"]
    assert to_multiset(topups_df.select(columns)) == to_multiset(
        [(0, 3, 9, "BANK", "20260702")]
    )


def make_event(
    device_id: str,
    epoch_seconds: int,
    name: str,
    params: dict | None = None,
    **overrides,
) -> dict:
    event_params = [
        {
            "key": key,
            "value": {"int_value" if isinstance(value, int) else "string_value": value},
        }
        for key, value in (params or {}).items()
    ]
    event_key = {
        "user_pseudo_id": device_id,
        "event_timestamp": epoch_seconds * 1_000_000,
        "event_name": name,
    }
    return {
        "event_date": "19700101",
        **event_key,
        "event_params": event_params,
        **overrides,
    }


def test_session_summary_deduplicates_retried_events(spark, sources):
    purchase = make_event(
        "d",
        9,
        "purchase",
        {"ga_session_id": 1, "engagement_time_msec": 40},
        event_value_in_usd=5.0,
    )
    events = [
        purchase,
        purchase,
        make_event("d", 2, "view_item", {"ga_session_id": 1}),
        make_event("d", 1, "no_session"),
    ]
    sessions_df = session_summary(spark, sources(app_events=events)).drop(
        "start_time", "end_time"
    )
    assert to_multiset(sessions_df) == to_multiset(
        [("d", 1, 2, "view_item", "purchase", 40, 1, 5.0)]
    )


def test_funnel_stage_counts_only_after_previous_stage(spark, sources):
    events = [
        make_event("a", 1, "add_to_cart"),
        make_event("a", 2, "view_item", traffic_source={"source": "mail"}),
        make_event("a", 2, "add_to_cart"),
        make_event("b", 1, "page_view", traffic_source={"source": "mail"}),
        make_event("b", 2, "view_item", traffic_source={"source": "ads"}),
        make_event("b", 3, "add_to_cart"),
        make_event("b", 4, "purchase"),
        make_event("c", 1, "page_view"),
    ]
    expected = [("mail", 2, 2, 1, 0, 0), ("未知", 1, 0, 0, 0, 0)]
    assert to_multiset(
        purchase_funnel(spark, sources(app_events=events))
    ) == to_multiset(expected)


def test_attribution_includes_cross_device_touchpoints_at_or_before_order_time(
    spark, sources
):
    def make_order(order_no, user_id, time):
        return {
            "change_id": ord(order_no),
            "order_no": order_no,
            "user_id": user_id,
            "create_time": time,
            "pay_time": time,
        }

    seconds_per_day = 86_400
    source_dir = sources(
        app_events=[
            *[make_event("phone", 5, "view", {"campaign": "spring"})] * 2,
            make_event(
                "laptop", 2 * seconds_per_day, "view", {"campaign": "sale"}, user_id="7"
            ),
            make_event(
                "phone",
                2 * seconds_per_day + 1,
                "view",
                {"campaign": "too late"},
                user_id="7",
            ),
        ],
        site_orders=[
            make_order("A", 7, at("1970-01-03")),
            make_order("B", 7, at("1970-01-02")),
            make_order("C", 8, at("1970-01-03")),
        ],
    )
    attribution_df = order_campaign_attribution(spark, source_dir)
    assert to_multiset(
        attribution_df.select(
            "order_no", "identity_id", "touch_cnt", "first_campaign", "last_campaign"
        )
    ) == to_multiset(
        [
            ("A", "laptop", 2, "spring", "sale"),
            ("B", "laptop", 1, "spring", "spring"),
            ("C", None, 0, None, None),
        ]
    )


def test_duplicate_scans_are_counted_per_feed_and_arrival_day(spark, sources):
    scan = {
        "feed": "z1",
        "express_no": "W",
        "change_time": "soon",
        "create_time": at("2026-07-01"),
    }
    profile_df = tracking_feed_day_profile(
        spark, sources(track_points=[scan, scan, scan | {"create_time": None}])
    )
    assert to_multiset(profile_df) == to_multiset(
        [
            ("z1", "20260701", 2, 1, 0, 1, 0, 2, 0, 2, 1, 2, 1),
            ("z1", "UNKNOWN", 1, 1, 0, 1, 0, 1, 0, 1, 0, 0, 0),
        ]
    )


def test_unlisted_milestones_are_kept_as_rows(spark, sources):
    timestamp = at("2026-07-01")
    op_types = ["已支付", "批量已发货", "新的操作"]
    operations = [
        {"id": n, "item_id": "A", "op_type": op_type, "create_time": timestamp}
        for n, op_type in enumerate(op_types)
    ]
    config = RunConfig(
        date(2026, 7, 13), initial_milestones={"paid": ["已支付"], "never": ["从未"]}
    )
    milestones_df = line_milestones_initial(
        spark, sources(order_operations=operations), config
    )
    assert to_multiset(milestones_df) == to_multiset(
        [("A", label, timestamp) for label in ("已支付", "已发货", "新的操作")]
    )


def test_ip_geolocation_fills_only_missing_member_location_fields(spark, sources):
    lookup_rows = [
        {"id": 1, "kind": "country", "code": "XA", "name": "甲国", "name_en": "Aland"},
        {"id": 2, "kind": "country", "code": "XB", "name": "乙国", "name_en": "Beland"},
        {
            "id": 3,
            "kind": "province",
            "code": "XA",
            "name": "北省",
            "aliases": ["北省"],
        },
        {
            "id": 4,
            "kind": "ip_range",
            "start_ip": 2**24,
            "end_ip": 2**25,
            "location": "北省东市",
        },
    ]
    signups = [
        {"platform": "APPLE", "create_time": at("2026-02-01")},
        {"platform": "MAIL", "create_time": None},
    ]
    members = [
        {
            "user_id": 1,
            "register_ip": "1.2.3.4",
            "status": 0,
            "signups": signups,
            "tags": ["b", None, "a", "b"],
        },
        {
            "user_id": 2,
            "register_ip": "1.2.3.4",
            "register_country": "Beland",
            "province": " ",
            "city": "",
        },
    ]
    users_df = user_dimension(spark, sources(members=members, ref_rows=lookup_rows))
    assert to_multiset(
        users_df.select(
            "usr_stat", "reg_pltf_cd", "usr_tag_list", "cntry_cd", "prov", "city"
        )
    ) == to_multiset(
        [
            (1, "MAIL", "a,b,b", "XA", "北省", "东市"),
            (0, "EMAIL", None, "XB", " ", "东市"),
        ]
    )


def test_product_takes_all_fields_from_latest_supplier_and_curation(spark, sources):
    old = {"update_time": at("2026-01-01")}
    new = {"update_time": at("2026-02-01")}
    suppliers = [
        new | {"shop_name": "first", "price": D(5)},
        new | {"shop_name": "tied"},
        old | {"price": D(7)},
    ]
    products = [
        {
            "id": 1,
            "feed": "internal",
            "suppliers": suppliers,
            "curations": [old | {"grade": 40}, {"grade": 50}],
        },
        {"id": 2, "feed": "internal", "curations": [{"grade": 45}]},
        {"id": 3, "feed": "internal", "curations": []},
        {"id": 4, "feed": "external"},
    ]
    dimension_df = product_dimension(spark, sources(product_feeds=products))
    assert to_multiset(
        dimension_df.select("id", "splr_nm", "splr_prc", "is_curated", "cur_lvl")
    ) == to_multiset(
        [(1, "tied", 0, 1, "A"), (2, None, 0, 1, "未知"), (3, None, 0, 0, None)]
    )


def test_listing_url_depends_on_platform(spark, sources):
    stores = [
        {"shop_type": "shopify", "shop_id": "7", "shop_url": "My.shop.example//"},
        {"shop_type": "TIKTOK", "shop_id": "7", "shop_url": "other.example"},
    ]
    detail = '{"handle": "cap", "product": {"permalink": "http://woo.example/cap"}}'
    cases = [
        ("Shopify", "7", detail),
        ("WooCommerce", "7", detail),
        ("SHOPIFY", "8", detail),
        ("SHOPIFY", "7", "{"),
    ]
    listings = [
        {
            "id": listing_id,
            "feed": "listing",
            "platform": platform,
            "shop_id": shop_id,
            "detail": detail_json,
        }
        for listing_id, (platform, shop_id, detail_json) in enumerate(cases)
    ]
    source_dir = sources(
        product_feeds=listings, members=[{"user_id": 1, "stores": stores}]
    )
    assert to_multiset(
        store_listing_dimension(spark, source_dir).select("id", "out_item_url")
    ) == to_multiset(
        [
            (0, "https://My.shop.example/products/cap"),
            (1, "http://woo.example/cap"),
            (2, None),
            (3, None),
        ]
    )


def test_account_manager_gmv_does_not_double_count_repurchased_line(spark, sources):
    defaults = {"user_id": 9, "create_time": at("2026-06-30")}
    lines = [
        defaults | {"id": n, "purchase_amount": D(amount)}
        for n, amount in ((1, 20), (2, 10), (3, 99))
    ]
    lines[2]["status"] = 9
    links = [{"src": 1, "bd_user_name": "north"}]
    site_lines = [
        {"item_no": item_no, "plugin_line_id": line_id, "links": links}
        for item_no, line_id in zip("ABC", (1, 1, 3))
    ]
    assert to_multiset(
        account_manager_gmv(
            spark, sources(dropship_lines=lines, order_lines=site_lines)
        )
    ) == to_multiset(
        [
            ("north", "2026-06", 2, 1, 1, 20, D("0.6667")),
            ("未知", "2026-06", 1, 0, 1, 10, D("0.3333")),
        ]
    )


def test_payment_joins_order_state_as_of_trade_time_and_skips_zero_length_intervals(
    spark, sources
):
    states = [(1, 0, "N"), (2, 6, "N"), (2, 1, "N"), (4, 9, " ")]
    orders = [
        {
            "change_id": n,
            "order_no": "A",
            "order_status": state,
            "pay_no": pay_no,
            "update_time": at(f"2026-07-0{day}"),
        }
        for n, (day, state, pay_no) in enumerate(states)
    ]
    times = [
        at("2026-06-30"),
        at("2026-07-01 23:59"),
        at("2026-07-02"),
        at("2026-07-09"),
        None,
    ]
    records = [
        {"id": n, "kind": "payment", "transaction_id": 9, "trade_time": time}
        for n, time in enumerate(times)
    ]
    records += [
        {"id": 8, "kind": "payment"},
        {"id": 9, "kind": "bill", "business_no": "N"},
    ]
    result_df = order_state_at_payment(
        spark, sources(site_orders=orders, pay_records=records)
    )
    assert [
        row[1:]
        for row in sorted(
            result_df.select("pay_rcd_id", "ord_stat", "outcome").collect()
        )
    ] == [
        (None, "NO_STATE"),
        (0, "FOUND"),
        (1, "FOUND"),
        (9, "FOUND"),
        (None, "NO_STATE"),
        (None, "NO_ORDER"),
    ]


def test_backlog_counts_line_from_stock_in_until_first_subsequent_exit(spark, sources):
    events = [
        ("A", "仓库已入库", 9),
        ("A", "已寄送海外", 12),
        ("B", "取消订购", 8),
        ("B", "系统入库", 10),
    ]
    events += [("C", "仓库已入库", 10), ("C", "已收到货", 10)]
    operations = [
        {
            "id": n,
            "item_id": item_id,
            "op_type": op_type,
            "create_time": at(f"2026-07-{day:02d}"),
        }
        for n, (item_id, op_type, day) in enumerate(events)
    ]
    lines = [
        {"item_no": item_no, "nums": quantity}
        for item_no, quantity in zip("ABC", (5, None, 7))
    ]
    backlog_df = warehouse_backlog_daily(
        spark, sources(order_operations=operations, order_lines=lines)
    )
    assert sorted(backlog_df.drop("wh_id").collect()) == [
        ("20260709", 1, 0, 1, 5, 0, 0),
        ("20260710", 2, 1, 2, 5, D("0.5"), 1),
        ("20260711", 0, 0, 2, 5, D("1.5"), 2),
        ("20260712", 0, 1, 1, 0, 2, 2),
        ("20260713", 0, 0, 1, 0, 3, 3),
    ]


def test_cohort_starts_with_first_order_not_fully_cancelled(spark, sources):
    purchases = [
        (1, 4, 24),
        (1, 5, 31),
        (1, 7, 31),
        (1, 7, 31),
        (2, 5, 31),
        (3, 5, 31),
        (None, 5, 31),
    ]
    orders, lines = [], []
    for n, (buyer_id, month, status) in enumerate(purchases):
        order_key = {"order_no": str(n)}
        pay_time = at(f"2026-0{month}-02")
        orders.append(
            order_key
            | {
                "change_id": n,
                "user_id": buyer_id,
                "create_time": pay_time,
                "pay_time": pay_time,
            }
        )
        lines.append(
            order_key
            | {
                "item_no": str(n),
                "goods_status": status,
                "write_price": D(10),
                "nums": 1,
            }
        )
    assert sorted(
        buyer_cohort_retention(
            spark, sources(site_orders=orders, order_lines=lines)
        ).collect()
    ) == [
        ("2026-05", 0, 3, 3, 3, 1, 30, 30),
        ("2026-05", 1, 3, 0, 0, 0, 0, 30),
        ("2026-05", 2, 3, 1, 2, D("0.3333"), 20, 50),
    ]

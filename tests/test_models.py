"""Tests for model holdout accuracy on the sample data, and for valid output on edge-case or missing input."""

import math
import re
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, to_multiset, make_df, make_source_df, run_duckdb_query
from tradequay.codes import PARCEL_RECEIVED
from tradequay.config import DEFAULT_CONFIG
from tradequay.plans.catalog.categories import CATEGORIES
from tradequay.plans.models.delivery import (
    DEFAULT_TRANSIT_DAYS,
    build_delivery_times,
    delivery_time_model,
)
from tradequay.plans.models.line_risk import abnormal_line_risk_model, build_line_risks
from tradequay.plans.models.scan_stages import (
    build_scan_stages,
    scan_text_stage_clusters,
)
from tradequay.plans.statements import load_statement
from tradequay.sources import raw

TRANSIT_DAYS_SQL = """
    SELECT package_no, send_time, if(days > 0, days, NULL) AS days
    FROM (SELECT *, (list_max([t.delivery_time FOR t IN tracks IF t.del_flag = 0]) * 1000 - epoch_us(send_time))
                    / 86400e6 AS days
          FROM parcels)
"""


def test_delivery_model_beats_median_baseline_on_holdout(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    ((median_days,),) = to_multiset(
        run_duckdb_query(
            f"SELECT median(days) FROM ({TRANSIT_DAYS_SQL}) WHERE send_time < '2026-05-15'",
            source_dir,
        )
    )
    delivered_parcels = delivery_time_model(spark, source_dir).dropna().collect()
    mae = fmean(abs(row.predicted_days - row.actual_days) for row in delivered_parcels)
    assert mae <= 0.6 * fmean(
        abs(median_days - row.actual_days) for row in delivered_parcels
    )


def test_every_holdout_parcel_gets_positive_prediction(spark, odd_dir):
    predictions_df = delivery_time_model(spark, odd_dir)
    holdout_parcels = run_duckdb_query(
        f"SELECT package_no, days FROM ({TRANSIT_DAYS_SQL}) WHERE send_time >= '2026-05-15'",
        odd_dir,
    )
    assert to_multiset(predictions_df.drop("predicted_days")) == to_multiset(
        holdout_parcels
    )
    assert all(0 < row.predicted_days < math.inf for row in predictions_df.collect())


def test_delivery_model_falls_back_to_default_without_training_data(spark):
    parcels_df = make_source_df(
        spark, raw.PARCELS, {"package_no": "P", "send_time": at("2026-07-01")}
    )
    assert build_delivery_times(
        parcels_df, DEFAULT_CONFIG
    ).first().predicted_days == pytest.approx(DEFAULT_TRANSIT_DAYS)


def test_risk_model_meets_auc_threshold_on_holdout(spark, data_dir):
    scored_lines = abnormal_line_risk_model(spark, str(data_dir / "sf0.1")).collect()
    normal_risks = sorted(row.risk for row in scored_lines if row.is_abnormal == 0)
    abnormal_ranks = [
        (bisect_left(normal_risks, row.risk) + bisect_right(normal_risks, row.risk)) / 2
        for row in scored_lines
        if row.is_abnormal
    ]
    assert fmean(abnormal_ranks) / len(normal_risks) >= 0.65


def test_risk_is_valid_probability_without_holdout_label_leakage(run):
    lines_df = run.table(raw.ORDER_LINES)
    categories_df = run.publish(CATEGORIES)
    risks = dict(
        build_line_risks(lines_df, categories_df, DEFAULT_CONFIG)
        .select("item_no", "risk")
        .collect()
    )
    assert set(risks) == {
        row.item_no for row in lines_df.where("create_time >= '2026-05-15'").collect()
    }
    assert all(0 <= risk <= 1 for risk in risks.values())

    holdout_cancelled_df = lines_df.withColumn(
        "goods_status", F.expr("if(create_time >= '2026-05-15', 24, goods_status)")
    )
    rescored_risks = dict(
        build_line_risks(holdout_cancelled_df, categories_df, DEFAULT_CONFIG)
        .select("item_no", "risk")
        .collect()
    )
    assert rescored_risks == pytest.approx(risks, abs=1e-6)


def test_scan_stages_follow_shipment_order_in_english_and_chinese(spark, sample_dir):
    descriptions = scan_text_stage_clusters(spark, sample_dir).collect()
    dictionary = run_duckdb_query(
        load_statement("description_dictionary"), sample_dir
    ).to_pylist()
    expected = [
        (row["description_masked"], row["node_count"])
        for row in dictionary
        if row["description_masked"]
    ]
    assert to_multiset(
        [(row.description_masked, row.node_count) for row in descriptions]
    ) == to_multiset(expected)

    def get_mean_stage(pattern: str) -> float:
        matching_rows = [
            row
            for row in descriptions
            if re.match(pattern, row.description_masked) and row.stage_no
        ]
        return fmean(
            [row.stage_no for row in matching_rows],
            [row.node_count for row in matching_rows],
        )

    english_stages = [
        get_mean_stage(prefix)
        for prefix in (
            "Label data",
            "Export papers",
            "Import check begun",
            "Handed over",
        )
    ]
    chinese_stages = [
        get_mean_stage(prefix)
        for prefix in ("货件资料", "出口查验", "进口单证", "已妥投")
    ]
    assert english_stages == sorted(set(english_stages))
    assert chinese_stages == pytest.approx(english_stages, abs=1)

    def get_distinct_stages(prefix: str) -> set[int]:
        return {
            row.stage_no
            for row in descriptions
            if row.description_masked.startswith(prefix)
        }

    assert get_distinct_stages("Nobody answered").isdisjoint(
        get_distinct_stages("Handed over")
    )


def test_descriptions_with_common_prefix_get_different_stages(spark):
    scan_sequences = [
        ("Parcel update, label created", "Parcel update, delivered"),
        ("您好，快件已揽收", "您好，快件已签收"),
    ]
    rows = [
        (str(n), event_seq, description, at("2026-07-01"), PARCEL_RECEIVED, None, None)
        for n in range(100)
        for event_seq, description in enumerate(scan_sequences[n % 2], 1)
    ]
    schema = """express_no string, event_seq bigint, description_masked string, event_time timestamp_ntz,
        pkg_stat bigint, prev_description_masked string, next_description_masked string"""
    stage_by_description = dict(
        build_scan_stages(make_df(spark, schema, rows))
        .select("description_masked", "stage_no")
        .collect()
    )
    assert all(
        stage_by_description[first] < stage_by_description[last]
        for first, last in scan_sequences
    )

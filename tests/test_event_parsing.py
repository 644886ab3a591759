"""Tests that an event's JSON columns are parsed in one from_json call, with the same result as per-column parsing."""

from itertools import product

from tests.helpers import make_df, get_physical_plan
from tradequay.config import DEFAULT_CONFIG
from tradequay.days import ALL_DAYS
from tradequay.functions.payloads import (
    parse_json,
    string_fields_schema,
    with_parsed_json,
)
from tradequay.plans.clickstream.behavior import build_behavior_events
from tradequay.plans.clickstream.landing import LANDED_EVENTS
from tradequay.sources.scratch import materialize


def test_well_formed_event_is_parsed_with_single_from_json_call(run):
    landed_df = materialize(LANDED_EVENTS.compute(run), "landed")
    plan_nodes = get_physical_plan(
        build_behavior_events(landed_df, ALL_DAYS, DEFAULT_CONFIG)
    ).splitlines()
    node_nearest_scan = [node for node in plan_nodes if "from_json" in node][-1]
    assert node_nearest_scan.count("from_json") == 1


def test_combined_json_parsing_matches_per_column_parsing(spark):
    # Synthetic valid and malformed JSON strings.
    json_strings = [
        '{"a":1}',
        '{"a":"x","b":[2]}',
        '[{"a":"y"},null]',
        "[]",
        "null",
        "7",
        None,
        "",
        '{"a":"',
        "{}}",
        "{} x",
    ]
    schemas = {
        "one": string_fields_schema("a", "b"),
        "many": f"array<{string_fields_schema('a')}>",
    }
    df = make_df(
        spark,
        "one_json string, many_json string",
        list(product(json_strings, json_strings)),
    )
    expected_df = df.withColumns(
        {name: parse_json(f"{name}_json", schema) for name, schema in schemas.items()}
    )
    assert with_parsed_json(df, schemas).collect() == expected_df.collect()

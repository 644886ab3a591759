import hashlib
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, evaluate_expression, session_settings
from tradequay.days import DayRange
from tradequay.functions import (
    choices,
    defaults,
    lists,
    network,
    numbers,
    payloads,
    text,
    times,
)


def assert_evaluates_to(spark, expression, schema, expected: dict):
    assert (
        dict(
            zip(
                expected, evaluate_expression(spark, expression, schema, list(expected))
            )
        )
        == expected
    )


def test_amounts_round_half_away_from_zero_and_default_to_zero(spark):
    expected = {"0.00005": D("0.0001"), "-0.00005": D("-0.0001"), "n/a": 0, None: 0}
    assert_evaluates_to(spark, defaults.as_amount("x"), "x string", expected)


def test_label_defaults_on_null_and_json_text_defaults_on_null_or_blank(spark):
    assert_evaluates_to(
        spark, defaults.as_label("x"), "x string", {None: "未知", "": ""}
    )
    assert_evaluates_to(
        spark,
        defaults.as_json_text("x", "[]"),
        "x string",
        {None: "[]", "  ": "[]", "{": "{"},
    )


def test_decode_can_keep_or_default_null(spark):
    assert_evaluates_to(
        spark,
        choices.decode("x", {1: "one"}),
        "x bigint",
        {1: "one", 2: "未知", None: "未知"},
    )
    assert_evaluates_to(
        spark,
        choices.decode("x", {1: "one"}, keep_null=True),
        "x bigint",
        {2: "未知", None: None},
    )
    assert_evaluates_to(spark, choices.decode("x", {}, "none"), "x bigint", {1: "none"})


def test_first_valid_returns_value_and_candidate_name(spark):
    selected = F.struct(
        *choices.first_valid({"A": "a", "B": "b"}, lambda value: value > 0)
    )
    assert_evaluates_to(
        spark,
        selected,
        "a int, b int",
        {(1, 2): (1, "A"), (0, 2): (2, "B"), (None, -1): (None, None)},
    )


def test_parse_integer_requires_full_match_of_ascii_digits(spark):
    expected = {
        "007": 7,
        "-2": None,
        " 1": None,
        "1\n": None,
        "1.0": None,
        "１": None,
        "9" * 19: None,
    }
    assert_evaluates_to(spark, numbers.parse_integer("x"), "x string", expected)
    assert_evaluates_to(
        spark,
        numbers.parse_integer("x", signed=True),
        "x string",
        {"-2": -2, "+2": None},
    )


def test_safe_divide_avoids_double_rounding(spark):
    just_below_midpoint = (D("49999999999"), D("1000000000000000"))
    expected = {
        (D(1), D(32)): D("0.0313"),
        (D(-1), D(32)): D("-0.0313"),
        just_below_midpoint: 0,
        (D(1), D(0)): None,
    }
    assert_evaluates_to(
        spark,
        numbers.safe_divide("a", "b", 4),
        "a decimal(28,4), b decimal(38,4)",
        expected,
    )


def test_extended_price_preserves_scale_and_handles_large_values(spark):
    expected = {
        (D("0.000016666666666666"), 3): D("0.000049999999999998"),
        (D(10**11), 2): D(2 * 10**11),
    }
    expected[D("-10000000000.000000000000000001"), 3] = D(
        "-30000000000.000000000000000003"
    )
    expected[D("0.000000000000000001"), 10**10 + 1] = D("0.000000010000000001")
    assert_evaluates_to(
        spark, numbers.extended_price("p", "n"), "p decimal(38,18), n bigint", expected
    )


def test_parse_volume(spark):
    expected = {
        "10*20*3.5": 700,
        "约 1*2*3*4cm": 6,
        "10x20x3": 0,
        "1.2.3*4*5": 0,
        "0.0707*0.0707*0.01": 0,
        None: 0,
    }
    assert_evaluates_to(spark, numbers.parse_volume("x"), "x string", expected)


@pytest.mark.parametrize(
    ("function", "value"),
    [
        (defaults.as_amount, "100000000000000"),
        (numbers.parse_volume, "50000*50000*50000"),
        (numbers.parse_volume, "*".join(["9" * 12] * 3)),
        (numbers.parse_volume, "9" * 20 + "*1*1"),
    ],
)
def test_numeric_overflow_raises_instead_of_defaulting_to_zero(spark, function, value):
    with pytest.raises(Exception, match="too large|OUT_OF_RANGE"):
        evaluate_expression(spark, function("x"), "x string", [value])


def test_label_cleaning(spark):
    assert_evaluates_to(
        spark,
        text.extract_first_chinese_sequence("x"),
        "x string",
        {"A-1 已入库：上架": "已入库", "sync": None},
    )
    assert_evaluates_to(
        spark,
        text.strip_remark("x"),
        "x string",
        {" Air ｜x|y": "Air", "|x": "", None: None},
    )
    assert_evaluates_to(
        spark,
        text.collapse_whitespace("x"),
        "x string",
        {" a\tb \r\n c\x0b": "a b c", "a　b": "a　b"},
    )
    assert_evaluates_to(
        spark,
        text.normalize_latin_name("x"),
        "x string",
        {"The Côte-d'Or": "CTEDOR", "the the": "THE"},
    )


def test_surrogate_key_uses_sentinel_for_null_component(spark):
    expected = {("L1", None): hashlib.md5(b"L1|-99").hexdigest()}
    assert_evaluates_to(
        spark, text.surrogate_key("a", "b"), "a string, b bigint", expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    time_in_dst_gap = at("2026-03-08 02:30")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_evaluates_to(
            spark,
            times.from_epoch_millis("x"),
            "x bigint",
            {1999: at("1970-01-01 00:00:01"), 0: None, 2**62: None},
        )
        assert_evaluates_to(
            spark,
            times.parse_strict_timestamp("x"),
            "x string",
            {" 2026-03-08 02:30:00 ": time_in_dst_gap},
        )
        assert_evaluates_to(
            spark,
            times.day_key("x"),
            "x timestamp_ntz",
            {at("2026-03-08 23:59:59"): "20260308"},
        )
        interval = (at("2026-03-08 00:00"), at("2026-03-08 04:00:18"))
        assert_evaluates_to(
            spark,
            times.hours_between("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            {interval: D("4.01")},
        )


def test_parse_strict_timestamp_returns_null_for_invalid_date_or_format(spark):
    invalid_timestamps = [
        "2026-02-30 00:00:00",
        "2026-01-01T00:00:00",
        "2026-1-1 0:00:00",
        "0000-01-01 00:00:00",
        "2026-01-01",
        "",
    ]
    assert_evaluates_to(
        spark,
        times.parse_strict_timestamp("x"),
        "x string",
        dict.fromkeys(invalid_timestamps),
    )


def test_timestamp_in_range_uses_half_open_interval(spark):
    expected = {
        at("2024-01-02"): True,
        at("2024-01-02 23:59:59.999999"): True,
        at("2024-01-03"): False,
        None: False,
    }
    assert_evaluates_to(
        spark,
        times.timestamp_in_range("x", DayRange.single(date(2024, 1, 2))),
        "x timestamp_ntz",
        expected,
    )


def test_days_since_is_never_negative(spark):
    expected = {at("2024-01-01 12:00"): D("2.50"), at("2024-01-05"): 0, None: 0}
    assert_evaluates_to(
        spark, times.days_since("x", date(2024, 1, 4)), "x timestamp_ntz", expected
    )


def test_latest_and_earliest_entry_break_ties_by_array_position(spark):
    schema = "x array<struct<name: string, create_time: int, update_time: int>>"
    entries = [
        {"name": name, "create_time": t, "update_time": t}
        for name, t in zip("abcd", [None, 1, 1, None])
    ]
    assert evaluate_expression(
        spark, lists.latest_entry("x")["name"], schema, [entries, [], None]
    ) == ["c", None, None]
    assert evaluate_expression(
        spark, lists.earliest_entry("x")["name"], schema, [entries]
    ) == ["a"]


def test_join_sorted_orders_by_code_point(spark):
    cases = [["b", None, "B", "😀", "～", "b"], [None], [""], None]
    assert evaluate_expression(
        spark, lists.join_sorted("x", ","), "x array<string>", cases
    ) == ["B,b,b,～,😀", None, "", None]


def test_truncated_json_yields_null_fields(spark):
    # The malformed JSON strings are synthetic.
    expected = {
        '{"a": 1}': "1",
        '{"a": "1"}': "1",
        '{"a": "1", "b": "cu': None,
        "{'a': 1}": None,
        "": None,
    }
    assert_evaluates_to(
        spark, payloads.parse_json_fields("x", "a", "b")["a"], "x string", expected
    )


def test_json_with_trailing_content_is_malformed(spark):
    # The malformed JSON strings are synthetic.
    malformed = [
        '{"a":"1"} junk',
        '{"a":"1"}}',
        '{"a":"1","b":NaN}',
        '{"a":"1"}]',
        '{"a":"1"},{"a":"2"}',
        '[{"a":"1"}]',
    ]
    assert_evaluates_to(
        spark,
        payloads.parse_json_field("x", "a"),
        "x string",
        dict.fromkeys([*malformed, None]) | {' {"a":"1"}\n': "1"},
    )


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    parsed = payloads.parse_json("x", "struct<a: string, b: struct<c: string>>")
    assert_evaluates_to(
        spark,
        parsed["a"],
        "x string",
        {'{"b": 5, "a": "1"}': "1", '{"a": "1", "b": [{"c": 2}]}': "1"},
    )


def test_duplicate_param_key_returns_first_non_null_value(spark):
    params = [
        {"key": key, "value": {"n": n}}
        for key, n in [("k", None), ("other", 1), ("k", 2), ("k", 3)]
    ]
    schema = "x array<struct<key: string, value: struct<n: int>>>"
    assert evaluate_expression(
        spark, payloads.param("x", "k", "n"), schema, [params, [], None]
    ) == [2, None, None]


def test_private_ip_detection_and_ipv4_conversion(spark):
    expected_is_private = {
        "100.64.0.1": True,
        "100.128.0.1": False,
        "172.31.x": True,
        "::1": True,
        "::12": False,
        "101.0.0.1": False,
    }
    assert_evaluates_to(
        spark, network.is_private_ip("x"), "x string", expected_is_private
    )
    expected_longs = {
        "255.255.255.255": 2**32 - 1,
        "001.0.0.010": 2**24 + 10,
        "1.0.0.256": None,
        "1.2.3": None,
    }
    assert_evaluates_to(spark, network.ipv4_to_long("x"), "x string", expected_longs)


def test_url_normalization(spark):
    expected_base_urls = {
        "a.example//": "https://a.example",
        "HTTP://A.example/": "HTTP://A.example",
    }
    assert_evaluates_to(spark, network.to_base_url("x"), "x string", expected_base_urls)
    assert_evaluates_to(
        spark,
        network.strip_url_scheme("x"),
        "x string",
        {"HTTPS://A.example/http://b": "a.example/b"},
    )

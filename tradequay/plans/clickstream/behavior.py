"""Behaviour events: flatten each event's nested parameter arrays and structs into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.choices import decode
from tradequay.functions.defaults import UNKNOWN_CODE
from tradequay.functions.numbers import parse_integer
from tradequay.functions.payloads import param, string_fields_schema, with_parsed_json
from tradequay.functions.times import ds_in_range, from_epoch_micros, from_epoch_millis
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.clickstream.landing import LANDED_EVENTS
from tradequay.plans.incremental import DailyIncrementalJob
from tradequay.plans.runs import StandaloneRun
from tradequay.sources.intake import ChangeTrackingSpec

# Output column -> key of an integer event parameter.
NUMBER_PARAMS = {
    "sess_id": "ga_session_id",
    "sess_seq_no": "ga_session_number",
    "engage_time_ms": "engagement_time_msec",
    "is_engaged_sess_event": "engaged_session_event",
    "entrance_cnt": "entrances",
    "batch_page_id": "batch_page_id",
    "batch_seq_no": "batch_ordering_id",
    "view_id": "firebase_screen_id",
    "prev_view_id": "firebase_previous_id",
}

# Output column -> key of a string event parameter.
TEXT_PARAMS = {
    "view_url": "page_location",
    "page_path": "page_path",
    "page_referrer_url": "page_referrer",
    "view_class": "firebase_screen_class",
    "prev_view_nm": "firebase_previous_screen",
    "prev_view_class": "firebase_previous_class",
    "event_orig_cd": "origin",
    "app_event_orig_cd": "firebase_event_origin",
    "event_src_nm": "source",
    "event_medium": "medium",
    "campaign": "campaign",
    "gclid": "gclid",
    "gad_src_cd": "gad_source",
    "gad_campaign_id": "gad_campaignid",
}

# Source struct -> {field: output column}.
STRUCT_COLUMNS = {
    "device": {
        "category": "dev_ctgy",
        "mobile_brand_name": "dev_brand_nm",
        "operating_system": "dev_os_nm",
        "language": "dev_lang",
        "time_zone_offset_seconds": "dev_tz_offset",
    },
    "geo": {"country": "geo_cntry", "region": "geo_rgn", "city": "geo_city"},
    "app_info": {"version": "app_ver", "app_store": "app_store_nm"},
    "traffic_source": {"source": "trfc_src_nm", "medium": "trfc_medium"},
    "privacy_info": {
        "analytics_storage": "analytics_stor_cd",
        "ads_storage": "ads_stor_cd",
    },
}

# Some exporters quote 64-bit integers, so numeric values are parsed as strings and cast afterwards.
_PARAM_VALUE = (
    "struct<string_value: string, int_value: string, set_timestamp_micros: string>"
)
_PARAM_LIST = f"array<struct<key: string, value: {_PARAM_VALUE}>>"


def _text(params_col: str, key: str) -> Column:
    return param(params_col, key, "string_value")


def _get_int_param(params_col: str, key: str) -> Column:
    return param(params_col, key, "int_value").try_cast("bigint")


def _get_property_set_time(key: str) -> Column:
    return from_epoch_micros(
        param("user_properties", key, "set_timestamp_micros").try_cast("bigint"),
        cut_to_seconds=1,
    )


def flatten_events(events: DataFrame, config: RunConfig) -> DataFrame:
    """Flatten nested events, which must have a ``ds`` column. ``view_nm`` is the page title, or else the app screen."""
    flattened_df = select_columns(
        extend(
            events, event_time=from_epoch_micros("event_timestamp", cut_to_seconds=1)
        ),
        "ds",
        "event_time",
        "event_name",
        "user_pseudo_id",
        "user_id",
        "platform",
        "stream_id",
        "event_value_in_usd",
        event_hour="CAST(hour(event_time) AS bigint)",
        stream_nm=decode(
            "CAST(stream_id AS string)", config.stream_names, UNKNOWN_CODE
        ),
        **{
            name: _get_int_param("event_params", key)
            for name, key in NUMBER_PARAMS.items()
        },
        **{name: _text("event_params", key) for name, key in TEXT_PARAMS.items()},
        is_sess_engaged=F.coalesce(
            parse_integer(_text("event_params", "session_engaged")),
            _get_int_param("event_params", "session_engaged"),
        ),
        view_nm=F.coalesce(
            _text("event_params", "page_title"),
            _text("event_params", "firebase_screen"),
        ),
        attr_usr_id=F.coalesce(
            _text("user_properties", "user_id"),
            _get_int_param("user_properties", "user_id").cast("string"),
        ),
        attr_usr_id_set_time=_get_property_set_time("user_id"),
        shr_cd=_text("user_properties", "share_code"),
        shr_cd_set_time=_get_property_set_time("share_code"),
        first_open_time=from_epoch_millis(
            _get_int_param("user_properties", "first_open_time")
        ),
        first_open_set_time=_get_property_set_time("first_open_time"),
        attr_sess_id=_get_int_param("user_properties", "ga_session_id"),
        attr_sess_seq_no=_get_int_param("user_properties", "ga_session_number"),
        attr_sess_set_time=_get_property_set_time("ga_session_id"),
        **{
            name: f"{struct}.{field}"
            for struct, fields in STRUCT_COLUMNS.items()
            for field, name in fields.items()
        },
    )
    return extend(flattened_df, dev_tz_offset="try_cast(dev_tz_offset AS bigint)")


def build_behavior_events(
    landed: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Parse all JSON columns in one pass and flatten them. The input is clustered by day, so no shuffle is needed."""
    array_schemas = dict.fromkeys(["event_params", "user_properties"], _PARAM_LIST)
    struct_schemas = {
        struct: string_fields_schema(*fields)
        for struct, fields in STRUCT_COLUMNS.items()
    }
    return flatten_events(
        with_parsed_json(
            landed.where(ds_in_range("ds", days)), array_schemas | struct_schemas
        ),
        config,
    )


BEHAVIOR_EVENTS = DailyIncrementalJob(
    "behavior_events_daily",
    build_behavior_events,
    control="engage_time_ms",
    watch=ChangeTrackingSpec(by_content=False),
    clustered=True,
    landed=LANDED_EVENTS,
)


def behavior_events_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all landed events with typed session, page, campaign, device, location and consent columns."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(LANDED_EVENTS)
    return run.publish(BEHAVIOR_EVENTS).select(
        "ds",
        "event_time",
        "event_hour",
        "event_name",
        "user_pseudo_id",
        "sess_id",
        "sess_seq_no",
        "engage_time_ms",
        "is_sess_engaged",
        "view_nm",
        "view_url",
        "campaign",
        "attr_usr_id",
        "attr_usr_id_set_time",
        "dev_ctgy",
        "geo_cntry",
        "app_ver",
        "trfc_src_nm",
        "ads_stor_cd",
    )

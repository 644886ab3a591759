"""Dictionary dimension and simple configuration dimensions whose sources differ only in status encoding."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import flag
from tradequay.functions.defaults import as_json_text, as_label, status_or_default
from tradequay.functions.numbers import parse_integer
from tradequay.functions.payloads import parse_json_fields
from tradequay.functions.text import is_truthy
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_dictionary(entries: DataFrame) -> DataFrame:
    """Build the dictionary dimension.

    Flags and statuses are entered manually in the source, so malformed values must not fail the job.
    """
    return select_columns(
        extend(entries, attrs=parse_json_fields("attrs", "dict_value", "is_default")),
        dict_cd="id",
        dict_type_cd="code",
        dict_label="name",
        dict_val="attrs.dict_value",
        is_dflt=flag(is_truthy("attrs.is_default")),
        dict_stat=status_or_default(parse_integer("status", signed=True)),
    )


DICTIONARY = Snapshot(
    "dictionary_dimension",
    build_dictionary,
    entries=raw.get_lookup_source("dict_entry"),
)


def dictionary_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per dictionary entry, with its value, default flag and status."""
    return StandaloneRun(spark, source_dir, config).publish(DICTIONARY)


ColumnSpec = dict[str, tuple[str, Callable[[str], Column]]]
"""Mapping from each target column to its source column and conversion function."""

PLAIN_COLUMNS: ColumnSpec = {
    "nm": ("name", as_label),
    "cd": ("code", as_label),
    "cfg_json": ("attrs", as_json_text),
    "stat": ("status", lambda status: status_or_default(parse_integer(status))),
}
ZERO_ENABLED_COLUMNS: ColumnSpec = {
    **PLAIN_COLUMNS,
    "stat": ("status", lambda status: flag(f"{status} = '0'")),
}

COLUMNS_BY_KIND = {
    "supplier_shop": PLAIN_COLUMNS,
    "pallet": PLAIN_COLUMNS,
    "price_template": PLAIN_COLUMNS,
    "pay_channel": ZERO_ENABLED_COLUMNS,
    "currency_config": ZERO_ENABLED_COLUMNS,
    "member_level": PLAIN_COLUMNS,
    "agent_level": PLAIN_COLUMNS,
    "message_config": PLAIN_COLUMNS,
    "fulfilment_service": PLAIN_COLUMNS,
}


def build_config_dimension(columns: ColumnSpec, rows: DataFrame) -> DataFrame:
    converted = {name: convert(source) for name, (source, convert) in columns.items()}
    return select_columns(rows, "id", "kind", **converted, update_time="update_time")


CONFIG_DIMENSIONS = [
    Snapshot(
        f"{kind}_dimension",
        partial(build_config_dimension, columns),
        rows=raw.get_lookup_source(kind),
    )
    for kind, columns in COLUMNS_BY_KIND.items()
]


def config_dimensions(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write one table per configuration source and return their union."""
    run = StandaloneRun(spark, source_dir, config)
    run.write_all(CONFIG_DIMENSIONS)
    return union_by_name(*map(run.table, CONFIG_DIMENSIONS))

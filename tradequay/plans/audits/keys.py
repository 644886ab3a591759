"""Integrity audits for the join keys used by the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.text import strip_remark, is_valid_key, null_if_empty
from tradequay.operators.filters import filter_valid_rows
from tradequay.operators.profiling import profile_conflicts, profile_join_key
from tradequay.operators.shaping import select_columns, union_with_source_tag
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

# Foreign keys: each child column mapped to the parent column it references.
RELATIONS = {
    "order_lines.order_no": "site_orders.order_no",
    "order_lines.plugin_line_id": "dropship_lines.id",
    "order_operations.item_id": "order_lines.item_no",
    "dropship_lines.order_id": "dropship_orders.order_id",
    "track_points.express_no": "parcels.express_no",
    "parcels.user_id": "members.user_id",
}


def build_join_key_audit(**tables: DataFrame) -> DataFrame:
    def select_key(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        is_string = tables[table].schema[column].dataType == StringType()
        return tables[table].select(
            F.when(is_valid_key(column), F.col(column)) if is_string else column
        )

    return union_with_source_tag(
        {
            child: profile_join_key(select_key(child), select_key(parent))
            for child, parent in RELATIONS.items()
        },
        "relation",
    )


_AUDITED_TABLES = {
    name.partition(".")[0] for relation in RELATIONS.items() for name in relation
}
JOIN_KEY_AUDIT = Snapshot(
    "join_key_audit",
    build_join_key_audit,
    **{table.name: table for table in raw.TABLES if table.name in _AUDITED_TABLES},
)


def join_key_audit(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """For each main join, count the raw rows whose key is missing or matches zero, one or multiple parent rows."""
    return StandaloneRun(spark, source_dir, config).table(JOIN_KEY_AUDIT)


def build_waybill_conflicts(parcels: DataFrame) -> DataFrame:
    attributes = select_columns(
        filter_valid_rows(parcels, "express_no"),
        "express_no",
        carrier=null_if_empty(strip_remark("logistic")),
        line=null_if_empty(strip_remark("line_name")),
        country=null_if_empty("trim(country)"),
        status="status",
    )
    return (
        profile_conflicts(attributes, "express_no")
        .where("row_cnt > 1")
        .withColumnRenamed("row_cnt", "parcel_cnt")
    )


WAYBILL_CONFLICTS = Snapshot(
    "waybill_conflict_profile", build_waybill_conflicts, parcels=raw.PARCELS
)


def waybill_conflict_profile(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return waybills shared by multiple parcels, with any conflicts in carrier, route, country or status."""
    return StandaloneRun(spark, source_dir, config).table(WAYBILL_CONFLICTS)

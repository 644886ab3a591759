"""Clickstream raw layer: load the nested event export into flat rows without losing data."""

from __future__ import annotations

import json
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.defaults import number_or_zero
from tradequay.functions.payloads import to_json_with_nulls
from tradequay.functions.times import ds_in_range
from tradequay.operators.aggregates import summarize
from tradequay.operators.profiling import validate_row_counts
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.incremental import DailyIncrementalJob
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources import raw
from tradequay.sources.intake import SourceState, ChangeTracker, ChangeTrackingSpec
from tradequay.sources.json_lines import MALFORMED, MISTYPED, parse_lines
from tradequay.sources.scratch import materialize

QUARANTINE_TABLE = "event_quarantine"
TEXT_FIELDS = ("event_name", "user_pseudo_id", "user_id", "platform")
NESTED_FIELDS = (
    "event_params",
    "user_properties",
    "user_ltv",
    "device",
    "geo",
    "app_info",
    "traffic_source",
    "ecommerce",
    "items",
    "privacy_info",
    "event_dimensions",
)


def build_landed_events(
    export: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Build the landing rows for ``days``, serializing nested fields to JSON.

    Rows are rebalanced by day before serialization because the JSON would be several times larger to shuffle.
    """
    return select_columns(
        export.where(ds_in_range("event_date", days)).hint("rebalance", "event_date"),
        ds="event_date",
        event_timestamp=number_or_zero("event_timestamp"),
        **{name: f"coalesce({name}, '')" for name in TEXT_FIELDS},
        stream_id=number_or_zero("stream_id"),
        event_value_in_usd="event_value_in_usd",
        **{
            f"{name}_json": F.coalesce(to_json_with_nulls(name), F.lit("null"))
            for name in NESTED_FIELDS
        },
        raw_json=to_json_with_nulls(F.struct(*export.columns)),
        sync_time=F.lit(config.sync_time.isoformat(" ", "seconds")),
    )


class LandingJob(DailyIncrementalJob):
    """A job that publishes a daily partition only if its row count reconciles with the export.

    A JSON Lines export may contain corrupt records. These are written verbatim, with a ``reason``, to the same day's
    partition of ``event_quarantine``. Neither table is updated unless their combined row count matches the lines read.
    """

    def feed(self, run: Run) -> tuple[SourceState, ChangeTrackingSpec]:
        export = run.delivered(raw.APP_EVENTS)
        if export.file_format == "json":
            return (
                export.line_feed(run.spark, run.source_dir, "event_date"),
                ChangeTrackingSpec(),
            )
        return super().feed(run)

    def restate(
        self,
        run: Run,
        tracker: ChangeTracker,
        days: DayRange,
        only: Collection[str] | None,
        note: str,
        overrides: dict[str, Any],
    ) -> None:
        # Reconcile against the source export even when the caller overrides the input.
        source_tracker = (
            self.take_in(run, None, {})[1] if self.feed_name in overrides else tracker
        )
        expected_counts = {
            ds: n
            for ds, n in source_tracker.day_counts().items()
            if ds in days and (only is None or ds in only)
        }
        export_df, corrupt_df = (
            tracker.rows() if only is None else tracker.rows_of_days(only)
        ), None
        if "line" in export_df.columns:
            export_df, corrupt_df = split_damaged(
                export_df.where(ds_in_range("ds", days))
            )

        def reconcile_and_quarantine(landed_df: DataFrame) -> None:
            def check_counts(*quarantined_dfs: DataFrame) -> None:
                validate_row_counts(
                    expected_counts,
                    union_by_name(
                        *(df.select("ds") for df in (landed_df, *quarantined_dfs))
                    ),
                    "ds",
                )

            if corrupt_df is None:
                check_counts()
            else:
                run.stored(QUARANTINE_TABLE).write_days(
                    corrupt_df, days, only=only, check=check_counts
                )

        result_df = self.built_from(run, export_df, overrides, days=days)
        self.stored(run).write_days(
            result_df, days, self.clustered, only, note, reconcile_and_quarantine
        )


def split_damaged(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the valid records, with ``event_date`` set to ``ds``, and the corrupt lines."""
    parsed_df = parse_lines(lines, StructType.fromDDL(raw.APP_EVENTS.schema))
    parsed_df = materialize(
        extend(parsed_df, line="if(reason IS NULL, NULL, line)"), "parsed-lines"
    )
    valid_df = extend(
        parsed_df.where("reason IS NULL"),
        record=F.col("record").withField("event_date", F.col("ds")),
    )
    return valid_df.select("record.*"), parsed_df.where("reason IS NOT NULL").select(
        "line", "reason", "ds"
    )


LANDED_EVENTS = LandingJob(
    "event_landing",
    build_landed_events,
    watch=ChangeTrackingSpec(ds="event_date"),
    clustered=True,
    export=raw.APP_EVENTS,
)


def build_landing_report(run: Run) -> DataFrame:
    """Return daily counts of read, landed and quarantined lines, devices and parameters for a landed JSON export."""
    line_counts_map = F.from_json(
        F.lit(json.dumps(LANDED_EVENTS.rows_taken_in(run))), "map<string, bigint>"
    )
    line_counts_df = run.spark.range(1).select(
        F.explode(line_counts_map).alias("ds", "lines")
    )
    landed_df = select_columns(
        run.table(LANDED_EVENTS),
        "ds",
        device="nullif(user_pseudo_id, '')",
        params="nvl(json_array_length(event_params_json), 0)",
    )
    return summarize(
        union_by_name(
            line_counts_df,
            landed_df,
            run.stored(QUARANTINE_TABLE).read_history().drop("line"),
        ),
        "ds",
        line_cnt=number_or_zero("sum(lines)"),
        landed_cnt="count(params)",
        malformed_cnt=f"count_if(reason = '{MALFORMED}')",
        mistyped_cnt=f"count_if(reason = '{MISTYPED}')",
        device_cnt="count(DISTINCT device)",
        param_cnt=number_or_zero("sum(params)"),
    )


def event_landing(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all events, partitioned by export date, with nested fields as JSON. Fail on a daily row count mismatch."""
    landed_df = StandaloneRun(spark, source_dir, config).publish(LANDED_EVENTS)
    return landed_df.select("ds", *landed_df.drop("ds").columns)

"""Tests for streaming from a JSON export that contains corrupt lines."""

from pathlib import Path

import pytest

from tests.helpers import assert_tables_equal, to_multiset, run_duckdb_query
from tests.test_changed_files import CORRUPT_LINES, FileFeedHarness, write_lines
from tests.test_streaming import delete_last_commit
from tradequay.plans.statements import load_statement
from tradequay.sources import raw
from tradequay.sources.folders import Folder
from tradequay.streaming.clickstream import DEVICE_VISITS, EVENT_LANDING, HOURLY_TRAFFIC

CORRUPT_LINE_CASES = [
    (line, reason) for reason, lines in CORRUPT_LINES.items() for line in lines
]


@pytest.fixture
def export(spark, tmp_path):
    return FileFeedHarness(spark, tmp_path, source_formats={"app_events": "json"})


@pytest.mark.parametrize(
    "stream",
    [EVENT_LANDING, HOURLY_TRAFFIC, DEVICE_VISITS],
    ids=lambda stream: stream.name,
)
def test_stream_output_excludes_corrupt_lines(spark, export, odd_dir, stream):
    run = export.night(13)
    events_df = raw.APP_EVENTS.read(spark, odd_dir)
    events_df.write.partitionBy("event_date").json(
        run.delivered(raw.APP_EVENTS).path(run.source_dir)
    )
    (latest_day,) = events_df.selectExpr(
        "max(event_date) FILTER (WHERE event_date RLIKE '^[0-9]+$')"
    ).first()
    write_lines(
        export,
        f"event_date={latest_day}/damaged",
        *(line for line, _ in CORRUPT_LINE_CASES),
    )
    assert_tables_equal(
        stream.process(run).toArrow(),
        run_duckdb_query(load_statement(stream.name), odd_dir),
    )


def test_each_line_is_written_to_exactly_one_table_when_batch_is_replayed(export):
    run = export.night(13)
    valid_line = '{"event_timestamp": "5", "event_name": "view", "user_pseudo_id": "d"}'
    write_lines(
        export,
        "event_date=20260711/a",
        valid_line,
        "{}",
        *(line for line, _ in CORRUPT_LINE_CASES),
    )
    EVENT_LANDING.process(run)
    delete_last_commit(EVENT_LANDING.folder(run).path)
    write_lines(export, "event_date=20260712/a", "{")

    assert to_multiset(EVENT_LANDING.process(run).drop("session_cnt")) == to_multiset(
        [("20260711", 1, 1), ("20260712", 0, 0)]
    )
    assert to_multiset(EVENT_LANDING.written(run)["damaged"]) == to_multiset(
        [
            *((line, reason, "20260711") for line, reason in CORRUPT_LINE_CASES),
            ("{", "malformed", "20260712"),
        ]
    )


@pytest.mark.parametrize(
    "days",
    [[], ["20260711", "", "a+b c", "50%/x:y", "七月"]],
    ids=["by line", "by folder"],
)
def test_streaming_and_batch_reads_assign_same_partition_dates(
    spark, export, tmp_path, days
):
    source = export.night(13).delivered(raw.VALID_EVENTS)
    for partition_dir in [
        Folder(spark, "").partition("event_date", day).name for day in days
    ] or ["."]:
        write_lines(
            export,
            f"{partition_dir}/a",
            '{"event_date": "20260701"}',
            '{"event_date": "20260702", "event_na',
            "?",
        )
    output_dir, checkpoint_dir = (
        str(Path(tmp_path, name)) for name in ("streamed", "checkpoints")
    )
    writer = source.line_stream(
        spark, str(tmp_path), files_per_batch=3
    ).writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()

    batch_df = source.line_feed(spark, str(tmp_path), "event_date").rows.select(
        "line", "ds"
    )
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(batch_df)
    assert {row.ds for row in batch_df.collect()} == set(
        days or ["20260701", "20260702", ""]
    )

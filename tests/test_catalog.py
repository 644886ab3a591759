"""Tests for catalog table registration and bucketed snapshot joins."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    to_multiset,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    session_settings,
    count_shuffled_rows,
)
from tradequay.days import DayRange
from tradequay.errors import WarehouseError
from tradequay.operators.snapshots import upsert_non_null
from tradequay.sources.buckets import BucketSpec
from tradequay.sources.folders import Folder
from tradequay.sources.names import TableComments, register_table
from tradequay.sources.tables import StoredTable

MON, TUE = DayRange(date(2024, 1, 1), date(2024, 1, 2))
COMMENTS = TableComments(
    "It's a \\ table of ${spark.app.name}", {"n": "A number's value", "ds": "The day"}
)


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path / "a table"))
    table.write_partition(make_df(spark, "n int", [(1,)]), MON)
    yield table
    spark.sql("DROP TABLE IF EXISTS numbers")


def test_registered_table_immediately_reflects_partition_writes_and_schema_evolution(
    spark, table
):
    mtimes = get_file_mtimes(table.folder.path)
    for _ in range(2):
        register_table(table, "numbers", COMMENTS)
    assert (
        to_multiset(spark.table("numbers")),
        get_file_mtimes(table.folder.path),
    ) == (to_multiset([(1, "20240101")]), mtimes)
    assert spark.catalog.getTable("numbers").description == COMMENTS.table
    columns = [
        (column.name, column.description, column.isPartition)
        for column in spark.catalog.listColumns("numbers")
    ]
    assert columns == [("n", "A number's value", False), ("ds", "The day", True)]

    table.write_partition(make_df(spark, "n int", [(2,)]), MON)
    assert to_multiset(spark.table("numbers")) == to_multiset([(2, "20240101")])
    table.write_partition(make_df(spark, "n bigint, word string", [(2**40, "x")]), TUE)
    assert to_multiset(spark.table("numbers")) == to_multiset(
        [(2, None, "20240101"), (2**40, "x", "20240102")]
    )


def test_date_filter_prunes_other_partitions(spark, table, tmp_path):
    table.write_partition(make_df(spark, "n int", [(2,)]), TUE)
    for path in tmp_path.glob("*/ds=20240101/part-*"):
        path.write_text("corrupted on purpose")
    register_table(table, "numbers", COMMENTS)
    assert to_multiset(
        spark.sql("SELECT n FROM numbers WHERE ds = '20240102'")
    ) == to_multiset([(2,)])


def test_register_table_rejects_name_conflict_and_preserves_existing_table(
    spark, table, tmp_path
):
    make_df(spark, "word string", [("mine",)]).write.saveAsTable(
        "numbers", path=str(tmp_path / "other")
    )
    with pytest.raises(WarehouseError, match="another table"):
        register_table(table, "numbers", COMMENTS)
    assert to_multiset(spark.table("numbers")) == to_multiset([("mine",)])


def test_bucketed_snapshot_is_not_shuffled_by_upsert_or_join(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path))
    bucket_spec = BucketSpec("id", 4)
    table.write_partition(
        spark.range(10_000).withColumn("state", F.lit("old")), MON, buckets=bucket_spec
    )
    delta_df = bucket_spec.gathered(
        spark.range(9_990, 10_010).withColumn("state", F.lit("new"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = upsert_non_null(
            table.read_partition(MON), delta_df, "id", voided=spark.range(5)
        )
        assert (
            len(merged_df.collect()) == 10_005 and count_shuffled_rows(merged_df) == 25
        )
        table.write_partition(merged_df, TUE, buckets=bucket_spec, clustered=True)
        joined_df = table.read_partition(MON).join(table.read_partition(TUE), "id")
        assert (
            "Exchange" not in get_physical_plan(joined_df)
            and joined_df.count() == 9_995
        )
    assert len(get_file_mtimes(table.partition(TUE).path)) == 4
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("tradequay_buckets")
    ]

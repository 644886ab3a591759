"""Tests for the load impact audit, using hand-computed expected results."""

import pytest

from tests.helpers import to_multiset
from tests.test_changed_files import REFUND, FileFeedHarness, make_operation, unreadable
from tradequay.cli import main
from tradequay.errors import MissingTableError
from tradequay.plans.audits.loads import audit_load_impact
from tradequay.plans.orders.operations import OPERATION_LOG
from tradequay.sources import raw


def test_load_impact_reports_each_published_load_without_reading_data_files(
    spark, tmp_path, capsys
):
    harness = FileFeedHarness(spark, tmp_path)
    source = raw.ORDER_OPERATIONS
    first_op, second_op, third_op, fourth_op = (
        make_operation(day, "A", REFUND, f"07-0{day}") for day in (1, 2, 3, 4)
    )
    harness.deliver(source, "corrected", first_op, second_op)
    deleted_file = harness.deliver(source, "withdrawn", third_op)
    harness.deliver(source, "untouched", fourth_op)
    harness.night(10).write(OPERATION_LOG)

    harness.deliver(source, "corrected", first_op | {"item_id": "B"}, second_op)
    harness.deliver(source, "late", make_operation(5, "C", REFUND, "06-30"))
    deleted_file.unlink()
    interrupted_run = harness.night(11)
    OPERATION_LOG.take_in(
        interrupted_run, OPERATION_LOG.stored(interrupted_run).note(), {}
    )
    harness.night(12).write(OPERATION_LOG)

    with unreadable(
        *deleted_file.parent.iterdir(), *tmp_path.glob("warehouse/*/ds=*/part-*")
    ):
        assert to_multiset(
            audit_load_impact(harness.night(12), OPERATION_LOG)
        ) == to_multiset(
            [
                *(
                    (1, "20260710", f"2026070{day}", 1, 0, 0, 1, 10 - day, "ADDED")
                    for day in (1, 2, 3, 4)
                ),
                (2, "20260712", "20260630", 1, 0, 0, 1, 12, "ADDED"),
                (2, "20260712", "20260701", 1, 1, 1, 1, 11, "RESTATED"),
                (2, "20260712", "20260702", 1, 1, 1, 1, 10, "REFILED"),
                (2, "20260712", "20260703", 0, 1, 1, 0, 9, "EMPTIED"),
            ]
        )
    cli_args = [
        "--sources",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--date",
        "2026-07-12",
    ]
    assert main(["impact", OPERATION_LOG.name, *cli_args]) == 0
    assert "EMPTIED" in capsys.readouterr().out


def test_load_impact_raises_if_table_was_never_loaded(run):
    with pytest.raises(MissingTableError, match="no record"):
        audit_load_impact(run, OPERATION_LOG)

"""Nightly pipeline that builds the core warehouse tables for one run date, from dimensions to marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.operators.profiling import control_totals
from tradequay.plans.catalog.categories import CATEGORIES
from tradequay.plans.clickstream.behavior import BEHAVIOR_EVENTS
from tradequay.plans.marts.gmv import (
    DROPSHIP_LINE_MART,
    RECONCILED_LINES,
    SITE_LINE_MART,
)
from tradequay.plans.marts.stuck import STUCK_PARCELS
from tradequay.plans.members.stores import STORES
from tradequay.plans.members.users import USERS
from tradequay.plans.orders.dropship import DROPSHIP_LINE_SNAPSHOT, DROPSHIP_ORDERS
from tradequay.plans.orders.site import SITE_LINE_SNAPSHOT, SITE_ORDER_SNAPSHOT
from tradequay.plans.parcels.facts import PARCEL_SNAPSHOT
from tradequay.plans.payments.facts import PAYMENT_FACTS, TOPUP_FACTS
from tradequay.plans.runs import Run, resolve_job_dependencies
from tradequay.sources.scratch import create_scratch_path

# Required output tables of the nightly run.
NIGHTLY_TABLES = (
    USERS,
    CATEGORIES,
    STORES,
    SITE_ORDER_SNAPSHOT,
    SITE_LINE_SNAPSHOT,
    DROPSHIP_ORDERS,
    DROPSHIP_LINE_SNAPSHOT,
    PARCEL_SNAPSHOT,
    PAYMENT_FACTS,
    TOPUP_FACTS,
    BEHAVIOR_EVENTS,
    SITE_LINE_MART,
    DROPSHIP_LINE_MART,
    RECONCILED_LINES,
    STUCK_PARCELS,
)


def build_nightly_tables(run: Run, resume: bool = True) -> None:
    """Verify that all sources exist, then write the nightly tables and their upstream dependencies."""
    jobs = resolve_job_dependencies(NIGHTLY_TABLES)
    run.verify_sources(jobs)
    run.write_all(jobs, resume)


def run_nightly_pipeline(run: Run, resume: bool = True) -> DataFrame:
    """Run :func:`build_nightly_tables` and return each nightly table's row count and control total."""
    build_nightly_tables(run, resume)
    return control_totals(
        {job.name: (run.table(job), job.control) for job in NIGHTLY_TABLES}
    )


def nightly_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig = DEFAULT_CONFIG,
    warehouse_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Build the run date's tables and their dependencies; return each nightly table's row count and control total.

    With ``resume``, a rerun on the same warehouse skips completed tables and rebuilds the rest. If
    ``warehouse_dir`` is omitted, a new warehouse is created under the shared checkpoint directory.
    """
    return run_nightly_pipeline(
        Run(
            spark,
            source_dir,
            warehouse_dir or create_scratch_path(spark, "warehouse"),
            config,
        ),
        resume,
    )

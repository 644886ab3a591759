"""Validate written data against control totals without recomputing the job's output."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation

from tradequay.errors import ControlTotalError
from tradequay.functions.columns import alias_columns

# Observed metrics arrive as a listener event, which an overloaded Spark driver may drop.
_OBSERVATION_TIMEOUT_SECONDS = 120


class ObservedRows:
    """DataFrame wrapper that collects a row count and sums of the integer or decimal ``columns`` during a write."""

    def __init__(self, df: DataFrame, columns: Sequence[str] = ()):
        sum_exprs = {
            name: f"try_sum(try_cast(`{name}` AS decimal(38,6)))" for name in columns
        }
        self._measures = alias_columns({"row_cnt": "count(*)", **sum_exprs})
        self._unobserved = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._measures)

    def verify(self, written_df: DataFrame) -> None:
        """Raise ``ControlTotalError`` if the data read back from storage does not match the expected totals.

        Tasks retried after executor loss are double-counted in observed metrics, so a mismatch is confirmed by
        recomputing the totals from the original DataFrame.
        """
        actual = self._totals(written_df)
        if actual != self._observed() and actual != (
            expected := self._totals(self._unobserved)
        ):
            raise ControlTotalError(f"offered {expected}, but stored {actual}")

    def _totals(self, df: DataFrame) -> dict:
        return df.agg(*self._measures).first().asDict()

    def _observed(self) -> dict:
        """Return the observed totals, or ``{}`` on timeout or if Spark optimized away the observer for empty input."""
        totals: dict = {}

        def wait_for_metrics() -> None:
            with suppress(Py4JError):
                totals.update(self._observation.get)

        thread = threading.Thread(target=wait_for_metrics, daemon=True)
        thread.start()
        thread.join(_OBSERVATION_TIMEOUT_SECONDS)
        return totals

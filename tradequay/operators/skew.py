"""Hot key detection and salting. Spark handles skewed joins automatically, but not skewed windows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.operators.aggregates import summarize
from tradequay.operators.sizing import repartition_by_key, task_count
from tradequay.operators.sketches import MAX_SHARE_DENOMINATOR, heavy_hitters_with_total

HOT_KEY_ROWS_SETTING = "spark.tradequay.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_HOT_KEYS_PER_PARTITION = 8
_MIN_SALTS = 64

Step = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return non-null keys with more rows than both the configured threshold and 1/8 of an average shuffle partition.

    This bounds the result to fewer than ten keys per partition for any input. The result only affects how a key's rows
    are processed, never which rows are processed.
    """
    return list(_count_hot_keys(df, key)[1])


def _count_hot_keys(df: DataFrame, key: str) -> tuple[int, dict]:
    """Return the number of rows with a non-null key and approximate row counts for :func:`find_hot_keys`."""
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    share_denominator = _HOT_KEYS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    total, heavy_hitters = heavy_hitters_with_total(
        df, key, min(share_denominator, MAX_SHARE_DENOMINATOR)
    )
    return total, {
        value: row_count
        for value, row_count in heavy_hitters.items()
        if row_count > threshold
    }


@dataclass(frozen=True)
class HotKeySplit:
    """A DataFrame split into ``ordinary`` and ``hot`` rows by key frequency. ``hot`` is None if no key is hot.

    Each part has its own task count from ``sizing.task_count``.
    """

    key: str
    hot_values: list
    ordinary: DataFrame
    hot: DataFrame | None
    ordinary_tasks: int | None = None
    hot_tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeySplit:
        """Split ``df`` into ordinary and hot rows. The key must not be null."""
        total, hot_key_counts = _count_hot_keys(df, key)
        hot_values = list(hot_key_counts)
        hot_row_count = sum(hot_key_counts.values())
        task_counts = (
            task_count(df.sparkSession, row_count)
            for row_count in (total - hot_row_count, hot_row_count)
        )
        is_hot = F.col(key).isin(hot_values)
        return cls(
            key,
            hot_values,
            df.where(~is_hot),
            df.where(is_hot) if hot_values else None,
            *task_counts,
        )

    def sized(self) -> HotKeySplit:
        """Repartition the ordinary rows by key into ``ordinary_tasks`` partitions if they need more than one task."""
        return replace(
            self,
            ordinary=repartition_by_key(self.ordinary, self.ordinary_tasks, self.key),
        )

    def partitioned(self) -> HotKeySplit:
        """Repartition the ordinary rows by key once for all later steps. Each step repartitions hot rows as needed."""
        return (
            self.sized()
            if self.ordinary_tasks
            else replace(self, ordinary=self.ordinary.repartition(self.key))
        )

    def spread(self, *by: str) -> HotKeySplit:
        """Repartition the hot rows by a finer key into ``hot_tasks`` partitions if they need more than one task."""
        return (
            self
            if self.hot is None
            else replace(self, hot=repartition_by_key(self.hot, self.hot_tasks, *by))
        )

    def transform(self, step: Step, hot_step: Step | None = None) -> HotKeySplit:
        """Apply ``step`` to both parts, using ``hot_step`` for the hot rows instead if given."""
        hot = None if self.hot is None else (hot_step or step)(self.hot)
        return replace(self, ordinary=step(self.ordinary), hot=hot)

    def matched(self, lookup: DataFrame) -> HotKeySplit:
        """Inner-join a lookup table with one row per key, broadcasting the few lookup rows for hot keys."""
        hot_lookup = F.broadcast(lookup.where(F.col(self.key).isin(self.hot_values)))
        return self.transform(
            lambda rows: rows.join(lookup, self.key),
            lambda rows: rows.join(hot_lookup, self.key),
        )

    def reduced(self, aggregate: Step) -> DataFrame:
        """Aggregate both parts to a few rows per key, then union and repartition by key as needed for later steps."""
        return repartition_by_key(
            self.transform(aggregate).rows(), self.ordinary_tasks, self.key
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


@dataclass(frozen=True)
class SaltedGroups:
    """Adds group headers and totals to each row in one shuffle, salting hot groups across tasks to avoid skew.

    Rows are partitioned by key and salt. An ordinary group has one salt, so a window covers the whole group. A hot
    group has many salts and gets its totals from a separate aggregation. Rows whose key identifies no group, often
    the most frequent key, are also salted; their totals are not meaningful.
    """

    key: str
    is_group: Column
    hot: list
    salts: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, is_group: ColumnOrName | None = None
    ) -> SaltedGroups:
        """Detect hot groups. ``is_group`` is a non-nullable predicate on the key alone (default: key is not null)."""
        is_group = F.isnotnull(key) if is_group is None else as_column(is_group)
        num_salts = max(
            _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(key, is_group, find_hot_keys(df.where(is_group), key), num_salts)

    @property
    def _is_hot(self) -> Column:
        return F.col(self.key).isin(self.hot)

    @property
    def _is_spread(self) -> Column:
        return ~self.is_group | self._is_hot

    def salted(self, rows: DataFrame, row_key: str) -> DataFrame:
        """Add a ``_salt`` column, hashed from ``row_key`` so that partitioning is deterministic across task retries."""
        salt = F.when(
            self._is_spread, F.pmod(F.hash(row_key), F.lit(self.salts))
        ).otherwise(0)
        return rows.withColumn("_salt", salt)

    def with_header(self, rows: DataFrame, headers: DataFrame) -> DataFrame:
        """Left-join salted rows to a table with one row per key."""
        salts = F.sequence(
            F.lit(0), F.when(self._is_spread, self.salts - 1).otherwise(0)
        )
        return rows.join(
            headers.withColumn("_salt", F.explode(salts)), [self.key, "_salt"], "left"
        )

    def with_totals(self, rows: DataFrame, /, **measures: ColumnOrName) -> DataFrame:
        """Add aggregates over each salted row's whole group."""
        window = Window.partitionBy(self.key, "_salt")
        windowed = rows.withColumns(
            {
                name: as_column(measure).over(window)
                for name, measure in measures.items()
            }
        )
        if not self.hot:
            return windowed
        hot_totals = summarize(rows.where(self._is_hot), self.key, **measures)
        # Safe to broadcast: there is only one row per hot key.
        hot_totals = F.broadcast(
            hot_totals.select(self.key, F.struct(*measures).alias("_hot"))
        )
        group_totals = {
            name: F.expr(f"if(_hot IS NULL, `{name}`, _hot.`{name}`)")
            for name in measures
        }
        return (
            windowed.join(hot_totals, self.key, "left")
            .withColumns(group_totals)
            .drop("_hot")
        )

"""Run and deployment configuration. Jobs never read the system clock."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time
from decimal import Decimal

from tradequay.days import ONE_DAY
from tradequay.masks import MASK_RULES
from tradequay.milestones import ALL_MILESTONES, KEY_MILESTONES
from tradequay.operators.redaction import MaskRule

# Exchange rates to the base currency, used when the source row has no valid rate.
FALLBACK_RATES = {
    "TRY": Decimal("0.164"),
    "COP": Decimal("0.0019"),
    "DKK": Decimal("1.11"),
    "NOK": Decimal("0.701"),
    "AED": Decimal("1.855"),
    "ARS": Decimal("0.0049"),
    "CLP": Decimal("0.0076"),
    "CZK": Decimal("0.329"),
    "HUF": Decimal("0.0226"),
    "PEN": Decimal("1.984"),
    "UYU": Decimal("0.171"),
}

# Keywords indicating that an IP range's detail field names a network provider rather than a city.
PROVIDER_KEYWORDS = (
    "公司",
    "网络",
    "电信",
    "联通",
    "移动",
    "网通",
    "铁通",
    "DNS",
    "服务器",
    "信息",
    "科技",
    "互联",
)
FOREIGN_PROVIDER_KEYWORDS = ("Telecom", "Hosting", "Cloud")


@dataclass(frozen=True)
class RunConfig:
    run_date: date
    """The business date being loaded."""
    sync_clock: time = time(3, 0)
    """Time of day at which the sources are extracted, on the morning after the run date."""
    source_formats: Mapping[str, str] = field(default_factory=dict)
    """Format overrides for raw tables delivered as ``orc`` or ``json`` rather than Parquet."""
    file_format: str = "parquet"
    """File format of warehouse tables: ``parquet`` or ``orc``."""
    bucket_count: int | None = None
    """Number of buckets for snapshots bucketed by order key. Defaults to the shuffle partition count."""
    database: str | None = None
    """Catalog database in which tables are registered. Defaults to the session's current database."""
    bootstrap_merge_days: int = 3
    """A new accumulating snapshot is bulk loaded up to this many days before the run date, then merged day by day."""
    reread_feeds: bool = False
    """Hash every feed file, even if its size and modification time are unchanged. Only changed data is restated."""
    batches_per_compaction: int = 100
    """Number of micro-batches between compactions of a stream's tables. Higher means fewer rewrites but slower reads."""
    milestones: Mapping[str, Sequence[str]] = field(default_factory=KEY_MILESTONES.copy)
    """Lifecycle table columns mapped to their operation labels. Marts and reports depend on the key milestones."""
    initial_milestones: Mapping[str, Sequence[str]] = field(
        default_factory=ALL_MILESTONES.copy
    )
    """Columns for the lifecycle table's initial load. Other labels are stored separately as rows."""
    extra_line_statuses: Mapping[str, str] = field(default_factory=dict)
    """Labels for deployment-specific site line statuses, keyed by code."""
    mask_rules: Sequence[MaskRule] = MASK_RULES
    fallback_rates: Mapping[str, Decimal] = field(default_factory=FALLBACK_RATES.copy)
    provider_keywords: Sequence[str] = PROVIDER_KEYWORDS
    foreign_provider_keywords: Sequence[str] = FOREIGN_PROVIDER_KEYWORDS
    stream_names: Mapping[str, str] = field(default_factory=dict)
    """Display names of analytics streams, keyed by stream ID."""
    test_shop_domains: Sequence[str] = ("staff.example", "platform.example")
    test_shop_names: Sequence[str] = ("demo store",)
    denied_supplier_shops: Sequence[str] = ("3007", "3019")
    denied_products: Sequence[str] = ()
    sales_window_days: int = 180
    stuck_window_months: int = 2
    holdout_days: int = 60
    """Models train on data older than this many days and score the rest."""

    @property
    def as_of(self) -> date:
        """The day after the run date. Waiting times are measured as of 00:00 on this day."""
        return self.run_date + ONE_DAY

    @property
    def sync_time(self) -> datetime:
        return datetime.combine(self.as_of, self.sync_clock)

    @property
    def holdout_start(self) -> date:
        return self.as_of - self.holdout_days * ONE_DAY

    @classmethod
    def from_toml(cls, text: str, run_date: date) -> RunConfig:
        """Parse a config from TOML. Keys must match this class's fields; unknown keys raise an error."""
        settings = tomllib.loads(text, parse_float=Decimal)
        if "mask_rules" in settings:
            settings["mask_rules"] = [
                MaskRule(**rule) for rule in settings["mask_rules"]
            ]
        return cls(run_date=run_date, **settings)


# Used when a job function is called without a config. The run date is the last complete day of the sample data.
DEFAULT_CONFIG = RunConfig(run_date=date(2026, 7, 13))

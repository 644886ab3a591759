"""Date ranges and ``yyyyMMdd`` partition keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def ds_of(day: date) -> str:
    """Format a date as a ``yyyyMMdd`` partition key."""
    return day.strftime("%Y%m%d")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. An omitted bound leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.bounded and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @property
    def bounded(self) -> bool:
        return self.first is not None and self.last is not None

    def __contains__(self, ds: str) -> bool:
        return (self.first is None or ds >= ds_of(self.first)) and (
            self.last is None or ds <= ds_of(self.last)
        )

    def __iter__(self) -> Iterator[date]:
        if not self.bounded:
            raise ValueError("an open range of days cannot be listed")
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )


ALL_DAYS = DayRange()


def merge_day_ranges(partition_keys: Iterable[str], max_ranges: int) -> list[DayRange]:
    """Merge partition keys into at most ``max_ranges`` covering date ranges, splitting at the largest gaps."""
    try:
        days = sorted(set(map(date.fromisoformat, partition_keys)))
    except ValueError:
        return [ALL_DAYS]
    gap_indices = [i for i in range(1, len(days)) if days[i] - days[i - 1] > ONE_DAY]
    split_indices = sorted(
        sorted(gap_indices, key=lambda i: days[i - 1] - days[i])[: max_ranges - 1]
    )
    bounds = [
        (days[start], days[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(days)])
        if days
    ]
    return [
        DayRange(first, None if last == date.max else last) for first, last in bounds
    ]

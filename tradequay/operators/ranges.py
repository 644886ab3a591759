"""Lookups on arbitrarily overlapping IP ranges, made disjoint by a sweep line over grid cells of the address space.

An address is only ever joined to its final range, so the cost is linear in ranges plus addresses even when thousands
of ranges are nested. Each window partition covers one cell, so the cell width bounds its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend, union_by_name

# Grid levels divide the address space into cells of 2^24, 2^20, ... down to single addresses.
_GRID_BITS = (24, 20, 16, 12, 8, 4, 0)
_SEGMENT_BITS = 20
_LAST_ADDRESS = 2**32 - 1


def build_disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Return disjoint ``first_ip`` to ``last_ip`` intervals, each with its source range as the ``winner`` struct.

    Where ranges overlap, the highest ``start_ip`` wins, then the highest ``range_id``.
    No interval crosses a multiple of 2^20, so lookups can be partitioned by address segment.
    """
    other_cols = (
        name for name in ranges.columns if name not in ("start_ip", "range_id")
    )
    bounds = {"low": "greatest(start_ip, 0)", "high": f"least(end_ip, {_LAST_ADDRESS})"}
    valid_ranges = select_columns(
        ranges.where("start_ip <= end_ip"),
        **bounds,
        winner=F.struct("start_ip", "range_id", *other_cols),
    )
    valid_ranges = valid_ranges.where("low <= high")

    segment_starts = ranges.sparkSession.range(
        0, _LAST_ADDRESS, 1 << _SEGMENT_BITS, 1
    ).toDF("place")
    boundaries = union_by_name(
        select_columns(valid_ranges, place="explode(array(low, high + 1))"),
        segment_starts,
    )
    best_ranges = extend(
        _best_ranges_per_grid(boundaries, valid_ranges),
        segment=f"shiftright(place, {_SEGMENT_BITS})",
    )
    best_ranges = summarize(
        best_ranges.repartition("segment"), ["segment", "place"], winner="max(winner)"
    )
    next_boundary = F.lead("place").over(Window.partitionBy("segment").orderBy("place"))
    last_ip = (
        F.coalesce(next_boundary, F.expr(f"shiftleft(segment + 1, {_SEGMENT_BITS})"))
        - 1
    )
    return select_columns(
        best_ranges, first_ip="place", last_ip=last_ip, winner="winner"
    ).where("winner IS NOT NULL")


def range_lookup(df: DataFrame, address_col: str, ranges: DataFrame) -> DataFrame:
    """Left join the range with ``start_ip <= address <= end_ip``; the highest ``start_ip`` wins, then ``range_id``.

    Only distinct addresses are looked up. They are sorted together with the intervals from
    :func:`build_disjoint_ranges`, and each is checked against the nearest preceding interval.
    """
    intervals = select_columns(
        build_disjoint_ranges(ranges),
        place="first_ip",
        stretch="struct(last_ip, winner)",
    )
    addresses = select_columns(df, place=address_col).dropna().distinct()
    segment_window = Window.partitionBy(F.shiftright("place", _SEGMENT_BITS)).orderBy(
        "place", F.isnull("stretch")
    )
    prev_interval = F.last("stretch", ignorenulls=True).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = extend(union_by_name(intervals, addresses), before=prev_interval).where(
        "stretch IS NULL AND place <= before.last_ip"
    )
    range_cols = (f"before.winner.`{name}`" for name in ranges.columns)
    return enrich(
        df, select_columns(matched, *range_cols, **{address_col: "place"}), address_col
    )


def _best_ranges_per_grid(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the highest-priority range containing each point at each grid level.

    A range is assigned to the coarsest grid whose cells are no wider than the range. It therefore touches the upper
    or lower edge of every cell it overlaps, which reduces the search to a running maximum in each direction.
    """
    grid_bits = F.coalesce(
        *(F.when(F.expr(f"high - low + 1 >= {1 << bits}"), bits) for bits in _GRID_BITS)
    )
    range_cells = extend(
        extend(ranges, bits=grid_bits),
        cell="explode(sequence(shiftright(low, bits), shiftright(high, bits)))",
    )
    reaches_cell_end = "shiftright(high + 1, bits) > cell"
    endpoints = select_columns(
        range_cells,
        "bits",
        "cell",
        place=f"if({reaches_cell_end}, greatest(low, shiftleft(cell, bits)), high)",
        upwards=f"if({reaches_cell_end}, winner, NULL)",
        downwards=f"if({reaches_cell_end}, NULL, winner)",
    )
    # Reduce both sides to one row per address, so that the cell width bounds the window partition size.
    endpoints = summarize(
        endpoints,
        ["bits", "cell", "place"],
        upwards="max(upwards)",
        downwards="max(downwards)",
    )
    query_points = extend(points.distinct(), bits=F.explode(F.lit(list(_GRID_BITS))))
    sweep_events = union_by_name(
        endpoints, extend(query_points, cell="shiftright(place, bits)", is_asked="true")
    )
    cell_window = Window.partitionBy("bits", "cell").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_max = F.max("upwards").over(cell_window.orderBy("place", "is_asked"))
    backward_max = F.max("downwards").over(
        cell_window.orderBy(F.desc("place"), "is_asked")
    )
    best_ranges = extend(sweep_events, winner=F.greatest(forward_max, backward_max))
    return best_ranges.where("is_asked AND (winner IS NOT NULL OR bits = 0)").select(
        "place", "winner"
    )

from collections import defaultdict
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_df
from tradequay.operators.allocation import allocate, allocate_exact
from tradequay.operators.skew import SaltedGroups


def parts(spark, groups: dict, exact: bool, hot: list) -> dict:
    """Return each group's per-line fee allocations, given a mapping of group key to (fee, line weights)."""
    lines = [
        (f"{key}-{n:03d}", key, D(w))
        for key, (_, weights) in groups.items()
        for n, w in enumerate(weights)
    ]
    fees_df = make_df(
        spark,
        "parcel string, fee decimal(18,4)",
        [(key, D(fee)) for key, (fee, _) in groups.items()],
    )
    salted_groups = SaltedGroups("parcel", F.isnotnull("parcel"), hot, salts=4)
    df = salted_groups.salted(
        make_df(spark, "line string, parcel string, weight decimal(18,4)", lines),
        "line",
    )
    df = salted_groups.with_header(df, fees_df)
    df = (
        allocate_exact(df, salted_groups, "weight", ["fee"], "line")
        if exact
        else allocate(df, salted_groups, "weight", ["fee"])
    )
    result = defaultdict(list)
    for row in sorted(df.select("line", "parcel", "alloc_fee").collect()):
        result[row.parcel].append(row.alloc_fee)
    return result


GROUPS = {
    "thirds": (100, [1, 1, 1]),
    "free": (10, [0, 0, 0]),
    "overspent": (100, [1] * 6 + [0]),
    None: (5, [1, 2]),
}
WITH_AND_WITHOUT_HOT_KEYS = pytest.mark.parametrize(
    "hot", [[], ["thirds", "free", "overspent"]], ids=["ordinary", "hot"]
)


@WITH_AND_WITHOUT_HOT_KEYS
def test_exact_allocation_assigns_rounding_remainder_to_last_line(spark, hot):
    assert parts(spark, GROUPS, exact=True, hot=hot) == {
        "thirds": [D("33.33"), D("33.33"), D("33.34")],
        "free": [D("3.333"), D("3.333"), D("3.334")],
        "overspent": [D("16.67")] * 6 + [D("-0.02")],
        None: [0, 0],
    }


@WITH_AND_WITHOUT_HOT_KEYS
def test_proportional_allocation_drops_rounding_remainder(spark, hot):
    assert parts(spark, GROUPS, exact=False, hot=hot) == {
        "thirds": [D("33.33")] * 3,
        "free": [0, 0, 0],
        "overspent": [D("16.67")] * 6 + [0],
        None: [0, 0],
    }


amounts = st.decimals(-1000, 100_000, places=4)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(amounts, st.lists(amounts, min_size=1, max_size=8)),
        min_size=10,
        max_size=20,
    )
)
def test_exact_allocations_sum_to_group_fee(spark, generated_groups):
    groups = {f"p{n}": group for n, group in enumerate(generated_groups)}
    allocated = parts(spark, groups, exact=True, hot=list(groups)[::2])
    assert {key: sum(shares) for key, shares in allocated.items()} == {
        key: fee for key, (fee, _) in groups.items()
    }

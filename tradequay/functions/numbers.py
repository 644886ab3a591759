"""Exact decimal arithmetic and lenient number parsing.

Spark reduces the scale of a product or quotient whose precision would exceed 38 digits. Rounding that result causes
double rounding, which can be off by one in the last decimal place. These functions round only once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.functions.defaults import (
    MONEY_TYPE,
    as_amount,
    number_or_zero,
    to_amount,
)

_DIMENSIONS_PATTERN = r"(?<![0-9.])[0-9.]+\*[0-9.]+\*[0-9.]+"


def parse_integer(text: ColumnOrName, signed: bool = False) -> Column:
    """Parse a string of 1 to 18 ASCII digits, allowing a leading minus if ``signed``. Other input returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{'-?' if signed else ''}[0-9]{{1,18}}\z"),
        text.try_cast("bigint"),
    )


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide and round half away from zero to ``scale`` decimal places. Return null if the denominator is 0."""
    working_scale = scale + 1
    unscaled = F.call_function(
        "div",
        as_column(numerator) * 10**working_scale,
        F.nullifzero(as_column(denominator)),
    )
    return (unscaled * F.lit(Decimal(1).scaleb(-working_scale))).cast(
        f"decimal(18,{scale})"
    )


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` to four decimal places, or 0 if the total is 0 or either input is null."""
    return number_or_zero(safe_divide(part, total, 4))


def float_share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute :func:`share` for floats, rounding off floating-point error first so it cannot decide a rounding tie."""
    return number_or_zero(
        F.try_divide(as_column(part), as_column(total))
        .cast("decimal(27,13)")
        .cast(MONEY_TYPE)
    )


def extended_price(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply a scale-18 source price by a quantity, computing integer and fractional parts separately to stay exact."""
    price = as_column(price)
    quantity = as_column(quantity).cast("decimal(19,0)")
    integer_part = (
        F.call_function("div", price, F.lit(1)).cast("decimal(18,0)") * quantity
    )
    fractional_part = (price % 1).cast("decimal(18,18)") * quantity
    return integer_part.cast("decimal(19,0)") + fractional_part.cast("decimal(37,18)")


def box_volume(
    length: ColumnOrName, width: ColumnOrName, height: ColumnOrName
) -> Column:
    """Return the exact product of three scale-4 dimensions, or null if any is null. Overflows at 10^15 or more."""
    area = (as_column(length) * as_column(width)).cast("decimal(22,8)")
    return (area * as_column(height).cast("decimal(15,4)")).cast("decimal(27,12)")


def _parse_dimensions(text: ColumnOrName) -> list[Column]:
    dimensions = F.split(
        F.regexp_extract(as_column(text), _DIMENSIONS_PATTERN, 0), r"\*"
    )
    return [F.get(dimensions, n) for n in range(3)]


def parse_volume(text: ColumnOrName) -> Column:
    """Return the volume of the first ``L*W*H`` match, or 0 if none. Dimensions and result are rounded to scale 4."""
    return as_amount(box_volume(*map(to_amount, _parse_dimensions(text))))


def parse_unrounded_volume(text: ColumnOrName) -> Column:
    """Return the volume of the first ``L*W*H`` match as an unrounded double of any magnitude, or 0 if none."""
    length, width, height = (
        dimension.try_cast("double") for dimension in _parse_dimensions(text)
    )
    return number_or_zero(length * width * height)

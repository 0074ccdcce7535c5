"""Exact arithmetic and byte size units."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reservelake.schemas import TOTAL

KB = 1024
MB = 1024**2
GB = 1024**3
TB = 1024**4

# Guaranteed significant digits of a double, and the integer and fractional digits of an interval.
DOUBLE_DIGITS = 15
INTERVAL_DIGITS = 12
INTERVAL_PLACES = 6


def total(amount: Column | str) -> Column:
    """Sum ``amount`` and cast to the shared ``TOTAL`` type; null if all values are null."""
    return F.sum(amount).cast(TOTAL)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def rounded_quotient(dividend: str, divisor: str, scale: int) -> Column:
    """Divide two exact SQL expressions, rounding half away from zero; null for a divisor of 0.

    Spark's decimal division is slow, and rounding its already rounded result can be wrong near a
    tie. This uses doubles when the rounding is unambiguous and falls back to integer division.
    """
    a = f"({dividend})"
    b = f"({divisor})"
    multiplier = 10**scale
    estimate = f"double({a}) / double({b}) * {multiplier}"
    is_unambiguous = (
        f"abs({estimate}) < 1e12 AND abs({estimate} - rint({estimate})) < 0.49"
    )
    magnitude = f"(abs({a}) * {2 * multiplier} + abs({b})) div (abs({b}) * 2)"
    unscaled = f"IF({is_unambiguous}, bigint(rint({estimate})), int(sign({estimate})) * ({magnitude}))"
    return F.expr(f"IF({b} = 0, NULL, {unscaled} * {_decimal_unit_literal(scale)})")


def double_to_decimal(expr: str, target_type: DecimalType) -> str:
    """Build SQL to convert a double to a decimal, rounding half away from zero; null on overflow.

    Rounding applies to the double's shortest decimal representation, which a cast obtains through
    string conversion. Most values have no excess digits and take a fast path that avoids it.
    """
    unscaled = f"rint({expr} * 1e{target_type.scale})"
    is_in_range = (
        f"abs({expr}) < 1e{min(DOUBLE_DIGITS - target_type.scale, INTERVAL_DIGITS)}"
    )
    is_exact = f"{is_in_range} AND {unscaled} / 1e{target_type.scale} = {expr}"
    unit = _decimal_unit_literal(target_type.scale)
    if 0 < target_type.scale <= INTERVAL_PLACES:
        # Second intervals are fixed-point values backed by a long, seven times faster than decimals.
        unit = f"INTERVAL '{unit}' SECOND"
    scaled = f"bigint({unscaled}) * {unit}"
    sql_type = target_type.simpleString()
    return f"IF({is_exact}, try_cast({scaled} AS {sql_type}), try_cast({expr} AS {sql_type}))"


def _decimal_unit_literal(scale: int) -> str:
    return f"{Decimal(1).scaleb(-scale):f}"

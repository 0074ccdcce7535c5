"""Actuarial measures derived from one result or cash flow row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reservelake.functions.arithmetic import rounded_quotient

NET_LIABILITY = DecimalType(20, 2)
ROUNDED_RATIO = DecimalType(8, 4)
ANNUAL_DISCOUNT_RATE = 0.04


def net_liability() -> Column:
    """Sum best estimate liability, risk adjustment and CSM, treating nulls as 0. Excludes losses."""
    return F.expr(
        "coalesce(best_estimate_liability, 0) + coalesce(risk_adjustment, 0)"
        " + coalesce(contractual_service_margin, 0)"
    ).cast(NET_LIABILITY)


def csm_ratio() -> Column:
    """Return the ratio of CSM to present value; null if either is null or present value is 0."""
    return F.expr(
        "try_divide(double(contractual_service_margin), double(present_value_future_cashflows))"
    )


def rounded_csm_ratio() -> Column:
    """Return the CSM ratio rounded to 4 decimal places; null if undefined or on overflow."""
    margin = "contractual_service_margin"
    present_value = "present_value_future_cashflows"
    is_in_range = F.expr(f"abs({margin}) < abs({present_value}) * 10000")
    return F.when(is_in_range, rounded_quotient(margin, present_value, 4)).try_cast(
        ROUNDED_RATIO
    )


def discount_factor(month: Column, annual_rate: float = ANNUAL_DISCOUNT_RATE) -> Column:
    """Return the present value of one unit paid at the end of ``month`` at a flat annual rate."""
    return F.pow(1 + annual_rate, month / -12)

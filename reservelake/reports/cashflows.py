"""Analyses of the monthly cash flow projections."""

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polyval
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import ceil_div, total
from reservelake.schemas import PROJECTION_KEY, PROJECTION_MONTHS

PRESENT_VALUES = {
    "pv_premium": "premium_inflow",
    "pv_claim": "claim_outflow",
    "pv_expense": "expense_outflow",
    "pv_investment": "investment_income",
    "pv_net": "net_cashflow",
}
RUNOFF_TOTALS = {
    "total_premium": "premium_inflow",
    "total_claims": "claim_outflow",
    "total_net": "net_cashflow",
}
# Enough bisection iterations on [0, 1] to bring the error below 1e-7.
BISECTION_STEPS = 23


def compute_present_values(cashflows_df: DataFrame) -> DataFrame:
    """Compute present values per projection from each row's discount factor, rounding only the sums."""
    return cashflows_df.groupBy(*PROJECTION_KEY).agg(
        F.count("*").alias("row_count"),
        *(
            total(F.col(cashflow_col) * F.col("discount_factor")).alias(name)
            for name, cashflow_col in PRESENT_VALUES.items()
        ),
    )


def compute_yearly_runoff(cashflows_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Aggregate cash flows by run, cohort and projection year, with a cumulative net cash flow.

    Each model point is assigned its minimum ``cohort_id`` in the run's results, or ``UNASSIGNED``.
    Both sides are pre-aggregated by model point before the join, so no join key has over 30 rows.
    """
    projection_year = (
        ceil_div(F.col("projection_month"), 12).cast("int").alias("projection_year")
    )
    yearly_df = (
        cashflows_df.filter(_is_in_term())
        .groupBy(*PROJECTION_KEY, projection_year)
        .agg(
            *(
                F.sum(cashflow_col).alias(name)
                for name, cashflow_col in RUNOFF_TOTALS.items()
            )
        )
    )
    cohorts_df = results_df.groupBy(*PROJECTION_KEY).agg(
        F.min("cohort_id").alias("cohort_id")
    )
    cumulative_window = Window.partitionBy("run_id", "cohort_id").orderBy(
        "projection_year"
    )
    return (
        yearly_df.join(cohorts_df, list(PROJECTION_KEY), "left")
        .fillna("UNASSIGNED", subset="cohort_id")
        .groupBy("run_id", "cohort_id", "projection_year")
        .agg(
            F.count("*").alias("model_points"),
            *(total(name).alias(name) for name in RUNOFF_TOTALS),
        )
        .withColumn(
            "cumulative_net", F.sum(F.zeroifnull("total_net")).over(cumulative_window)
        )
    )


def compute_break_even_rates(cashflows_df: DataFrame) -> DataFrame:
    """Find the flat annual rate in [0, 1] at which each projection's net present value (NPV) is 0.

    ``bracketed`` indicates whether the NPV changes sign over that interval; if not, the rate is
    null. Monthly totals are pivoted into one row per year before the shuffle, so each projection
    is shuffled and passed to the solver as at most 30 rows, even if it has duplicate months.
    """
    monthly_totals_sql = ", ".join(
        f"sum(IF(month_no = {month}, cents, 0))" for month in range(12)
    )
    yearly_df = (
        cashflows_df.filter(_is_in_term() & F.isnotnull("net_cashflow"))
        .selectExpr(
            "*",
            "(projection_month - 1) div 12 AS year_no",
            "(projection_month - 1) % 12 AS month_no",
            "rint(double(net_cashflow) * 100) AS cents",
        )
        .groupBy(*PROJECTION_KEY, "year_no")
        .agg(
            F.count("*").alias("rows"),
            F.sum("net_cashflow").alias("net"),
            F.expr(f"array({monthly_totals_sql}) AS months"),
        )
    )
    projections_df = yearly_df.groupBy(*PROJECTION_KEY).agg(
        F.sum("rows").alias("rows_used"),
        total("net").alias("undiscounted_net"),
        F.collect_list(F.struct("year_no", "months")).alias("years"),
    )
    rate = _solve_rate(F.col("years"), F.signum("undiscounted_net"))
    return projections_df.withColumn("break_even_rate", rate).select(
        *PROJECTION_KEY,
        "rows_used",
        "undiscounted_net",
        F.isnotnull("break_even_rate").alias("bracketed"),
        "break_even_rate",
    )


def _is_in_term() -> Column:
    return F.col("projection_month").between(1, PROJECTION_MONTHS)


def _solve_rate(yearly_flows: Column, sign_at_zero: Column) -> Column:
    """Solve for the rate by vectorized bisection per Arrow batch; null if NPV has no sign change."""

    @F.arrow_udf("double")
    def bisect(yearly_flows: pa.Array, sign_at_zero: pa.Array) -> pa.Array:
        batch_size = len(yearly_flows)
        entries = yearly_flows.flatten()
        sign = sign_at_zero.to_numpy()
        projection_idx = np.repeat(
            np.arange(batch_size), yearly_flows.value_lengths().to_numpy()
        )
        monthly_flows = entries.field("months").flatten().to_numpy().reshape(-1, 12)
        cashflows = np.zeros((PROJECTION_MONTHS // 12, 12, batch_size))
        cashflows[entries.field("year_no").to_numpy(), :, projection_idx] = (
            monthly_flows
        )

        def has_sign_change(rate: np.ndarray) -> np.ndarray:
            # Discount whole years first: this is exact at a rate of 1, where the bracket is checked.
            discounted_flows = polyval(1 / (1 + rate), cashflows, tensor=False)
            return (
                sign * polyval((1 + rate) ** (-1 / 12), discounted_flows, tensor=False)
                < 0
            )

        low = np.zeros(batch_size)
        high = np.ones(batch_size)
        bracketed = has_sign_change(high)
        for _ in range(BISECTION_STEPS):
            mid = (low + high) / 2
            sign_changed = has_sign_change(mid)
            low = np.where(sign_changed, low, mid)
            high = np.where(sign_changed, mid, high)
        return pa.array((low + high) / 2, mask=~bracketed)

    return bisect(yearly_flows, sign_at_zero)

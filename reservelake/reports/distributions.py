"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservelake.functions.measures import NET_LIABILITY, net_liability
from reservelake.schemas import COHORT_KEY

# A theta sketch with 2^14 hashes is exact up to that cardinality, with a 0.8% standard error above
# it. It retains the smallest hashes, so duplicates and row order don't affect the estimate.
THETA_LOG_SIZE = 14
# A KLL sketch of this size has a rank error below 0.05% at 99% confidence.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p95": 0.95, "p995": 0.995}


def estimate_distinct_model_points(results_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct model points per cohort key.

    Also estimates distinct model points across all dates for each cohort and reporting standard.
    """
    sketches_df = results_df.groupBy(*COHORT_KEY).agg(
        F.count("*").alias("row_count"),
        # Hash first so that empty IDs are counted; the sketch ignores empty strings.
        F.theta_sketch_agg(F.xxhash64("model_point_id"), THETA_LOG_SIZE).alias(
            "sketch"
        ),
    )
    cohort_window = Window.partitionBy("cohort_id", "reporting_standard")
    merged_sketch = F.theta_union_agg("sketch", THETA_LOG_SIZE).over(cohort_window)
    return sketches_df.select(
        *COHORT_KEY,
        "row_count",
        F.theta_sketch_estimate("sketch").alias("model_points"),
        F.theta_sketch_estimate(merged_sketch).alias("all_dates_model_points"),
    )


def estimate_liability_percentiles(results_df: DataFrame) -> DataFrame:
    """Return exact min/max and approximate net liability quantiles by date, standard and scenario.

    The sketch stores integer cents, so each quantile is an observed value, even for large amounts.
    """
    group_cols = ("valuation_date", "reporting_standard", "scenario_id")
    sketch = F.kll_sketch_agg_bigint("cents", KLL_SIZE)
    stats_df = (
        results_df.select(
            *group_cols, (net_liability() * 100).cast("bigint").alias("cents")
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.min("cents").alias("least"),
            F.max("cents").alias("greatest"),
            F.kll_sketch_get_quantile_bigint(
                sketch, F.lit([*QUANTILES.values()])
            ).alias("found"),
        )
    )
    stats_in_cents = {
        "min_net": F.col("least"),
        "max_net": F.col("greatest"),
        **{name: F.col("found")[index] for index, name in enumerate(QUANTILES)},
    }
    return stats_df.select(
        *group_cols,
        "row_count",
        *(
            (cents * F.expr("0.01")).cast(NET_LIABILITY).alias(name)
            for name, cents in stats_in_cents.items()
        ),
    )

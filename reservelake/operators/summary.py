"""The curated layer: totals per cohort, valuation date and reporting standard.

A summary stores the sum and count behind its mean ratio, so summaries can be combined without
rescanning the rows. A tiny present value gives a huge ratio, which would cause precision loss in a
sum of doubles. ``ratio_sum`` is therefore an exact decimal, and only the fractional parts of
unrounded ratios go into the double ``ratio_rest``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StructType

from reservelake.functions.arithmetic import rounded_quotient, total
from reservelake.functions.measures import ROUNDED_RATIO, csm_ratio, rounded_csm_ratio
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.operators.enrichment import IS_ADDITION, EnrichedTable
from reservelake.operators.upsert import INSERT, KEPT, UPDATE, upsert
from reservelake.schemas import (
    COHORT_KEY,
    COMPLETED,
    COUNT,
    TEXT,
    TIMESTAMP,
    TOTAL,
    columns,
)
from reservelake.sources.tables import ROWS, SnapshotTable

SUMMED_AMOUNTS = {
    "total_bel": "best_estimate_liability",
    "total_ra": "risk_adjustment",
    "total_csm": "contractual_service_margin",
    "total_revenue": "insurance_revenue",
    "total_expense": "insurance_service_expense",
}
MEASURES = (
    "model_point_count",
    "total_bel",
    "total_ra",
    "total_csm",
    "total_net_liability",
    "avg_csm_ratio",
    "total_revenue",
    "total_expense",
)
ADDITIVE_MEASURES = (
    "model_point_count",
    *SUMMED_AMOUNTS,
    "ratio_sum",
    "ratio_rest",
    "ratio_count",
)
SUMMARY_COLUMNS = (*COHORT_KEY, *MEASURES)
ROUNDED_RATIO_SUM_TYPE = DecimalType(26, 4)


def build_summary_schema(rounded: bool) -> StructType:
    """Return the summary schema for enriched rows with rounded or unrounded ratios."""
    return columns(
        cohort_id=TEXT,
        valuation_date=DateType(),
        reporting_standard=TEXT,
        model_point_count=COUNT,
        **dict.fromkeys([*SUMMED_AMOUNTS, "total_net_liability"], TOTAL),
        avg_csm_ratio=ROUNDED_RATIO if rounded else DoubleType(),
        ratio_sum=ROUNDED_RATIO_SUM_TYPE if rounded else DecimalType(38, 0),
        ratio_rest=DoubleType(),
        ratio_count=COUNT,
    )


class SummaryTable(SnapshotTable):
    """The stored cohort summary."""

    def __init__(self, spark: SparkSession, path: str, *, rounded: bool):
        schema = columns(
            build_summary_schema(rounded), last_action=TEXT, updated_at=TIMESTAMP
        )
        super().__init__(spark, path, schema)

    def merge(self, summary: DataFrame) -> None:
        """Upsert ``summary`` by cohort key, keeping the rows for all other keys."""
        self.write(upsert(self.read(), summary, COHORT_KEY))

    def add_increment(self, summary: DataFrame, increment_id: str) -> None:
        """Add the ``summary`` of new rows to the stored totals, without rescanning earlier rows.

        Idempotent: an ``increment_id`` that has already been applied is ignored.
        """
        existing = self.read().withColumn("is_new", F.lit(False))
        increment = summary.withColumns(
            {"is_new": F.lit(True), "updated_at": timestamp_ntz_literal(utc_now())}
        )
        action = F.when(F.bool_and("is_new"), INSERT).when(F.bool_or("is_new"), UPDATE)
        combined = combine_summaries(
            existing.unionByName(increment, allowMissingColumns=True),
            COHORT_KEY,
            action.otherwise(KEPT).alias("last_action"),
            F.max("updated_at").alias("updated_at"),
        )
        self.write(combined, increment_id)

    def follow(self, silver: EnrichedTable) -> None:
        """Incrementally add the rows committed to ``silver`` since the last call."""
        if commits := silver.commits_after(self.followed("silver")):
            new_rows = silver.history(ROWS, commits).filter(IS_ADDITION)
            self.add_increment(summarize(new_rows), f"silver@{commits[-1]}")


def summarize(enriched: DataFrame, keys: Sequence[str] = COHORT_KEY) -> DataFrame:
    """Aggregate enriched rows by key. ``model_point_count`` counts rows, not distinct ids."""
    return _with_derived_measures(_sums(enriched, keys))


def summarize_results(
    results: DataFrame, metadata: DataFrame, *, rounded: bool = False
) -> DataFrame:
    """Compute the summary of the enriched ``results`` without building the enriched rows.

    Each run is pre-aggregated and then weighted by its metadata row count, which avoids shuffling
    or fanning out the result rows.
    """
    with_ratio = results.withColumn(
        "csm_ratio", rounded_csm_ratio() if rounded else csm_ratio()
    )
    metadata_counts = metadata.groupBy("run_id").agg(F.count("*").alias("copies"))
    weighted = (
        _sums(with_ratio, (*COHORT_KEY, "run_id"))
        .join(metadata_counts, "run_id", "left")
        .selectExpr(
            *COHORT_KEY,
            *(f"{name} * coalesce(copies, 1) AS {name}" for name in ADDITIVE_MEASURES),
        )
    )
    return combine_summaries(weighted, COHORT_KEY)


def summarize_completed_runs(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Aggregate completed runs by cohort key and scenario, ignoring duplicate metadata rows."""
    completed_runs = (
        metadata.filter(F.col("status") == COMPLETED).select("run_id").distinct()
    )
    keys = (*COHORT_KEY, "scenario_id")
    run_totals = _sums(results.withColumn("csm_ratio", csm_ratio()), (*keys, "run_id"))
    totals = combine_summaries(
        run_totals.join(completed_runs, "run_id"), keys, F.count("*").alias("run_count")
    )
    return totals.select(*keys, "run_count", *MEASURES)


def combine_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Combine summary rows by key, computing ``extra_aggs`` in the same aggregation."""
    sums = summaries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES), *extra_aggs
    )
    return _with_derived_measures(sums)


def _sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if isinstance(df.schema["csm_ratio"].dataType, DecimalType):
        exact_sql = "CAST(csm_ratio AS decimal(16,4))"
        remainder_sql = "0D"
    else:
        exact_sql = "CAST(bigint(csm_ratio) AS decimal(20,0))"
        remainder_sql = "csm_ratio - bigint(csm_ratio)"
    return df.groupBy(*keys).agg(
        F.count("*").alias("model_point_count"),
        *(total(amount).alias(name) for name, amount in SUMMED_AMOUNTS.items()),
        F.expr(f"sum({exact_sql}) AS ratio_sum"),
        F.expr(f"sum({remainder_sql}) AS ratio_rest"),
        F.count("csm_ratio").alias("ratio_count"),
    )


def _with_derived_measures(sums: DataFrame) -> DataFrame:
    is_rounded = sums.schema["ratio_sum"].dataType.scale > 0
    if is_rounded:
        exact_sum_sql = f"CAST(ratio_sum AS {ROUNDED_RATIO_SUM_TYPE.simpleString()})"
        avg_ratio = rounded_quotient(exact_sum_sql, "ratio_count", 4).cast(
            ROUNDED_RATIO
        )
    else:
        avg_ratio = F.expr("try_divide(ratio_sum + ratio_rest, ratio_count)")
    net_liability = F.expr(
        "coalesce(total_bel, 0) + coalesce(total_ra, 0) + coalesce(total_csm, 0)"
    )
    return sums.withColumns(
        {"total_net_liability": net_liability.cast(TOTAL), "avg_csm_ratio": avg_ratio}
    )

"""Data quality checks on the raw tables: completeness and model validation rules."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reservelake import schemas
from reservelake.functions.arithmetic import total
from reservelake.functions.measures import discount_factor, net_liability
from reservelake.functions.sql_text import identifier
from reservelake.operators.deduplication import get_latest_results
from reservelake.operators.joins import join_lookup
from reservelake.schemas import COHORT_KEY, PROJECTION_KEY, PROJECTION_MONTHS, TOTAL

DISCOUNT_TOLERANCE = 1e-8
MONTHS_PER_MASK = 60
# Caps the number of bucket IDs broadcast during duplicate detection, regardless of table size.
KEY_BUCKETS = 1_000_000


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def reconcile_run_row_counts(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reconcile each run's result row count with the maximum count declared in its metadata."""
    loaded_counts = results.groupBy("run_id").agg(F.count("*").alias("result_rows"))
    declared_counts = metadata.groupBy("run_id").agg(
        F.count("*").alias("metadata_rows"),
        F.max("model_point_count").alias("declared_rows"),
    )
    status = (
        F.when(F.col("metadata_rows") == 0, "NO_METADATA")
        .when(F.col("result_rows") == 0, "NO_RESULTS")
        .when(F.isnull("declared_rows"), "UNDECLARED")
        .when(F.col("difference") < 0, "SHORT")
        .when(F.col("difference") > 0, "EXCESS")
        .otherwise("MATCH")
    )
    return (
        loaded_counts.join(declared_counts, "run_id", "full")
        .fillna(0, subset=["result_rows", "metadata_rows"])
        .withColumn("difference", F.col("result_rows") - F.col("declared_rows"))
        .withColumn("verdict", status)
    )


def validate_cashflow_parity(cashflows: DataFrame) -> DataFrame:
    """Check net cash flows against components and discount factors against the curve, per run."""
    diffs_df = cashflows.select(
        "run_id",
        F.expr(
            "net_cashflow - (premium_inflow - claim_outflow - expense_outflow + investment_income)"
        ).alias("net_gap"),
        (F.col("discount_factor") - discount_factor(F.col("projection_month"))).alias(
            "curve_gap"
        ),
    )
    return diffs_df.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("net_gap")).alias("net_unchecked"),
        F.count_if(F.col("net_gap") != 0).alias("net_mismatches"),
        F.max(F.abs("net_gap")).cast(TOTAL).alias("max_net_gap"),
        F.count_if(F.isnull("curve_gap")).alias("discount_unchecked"),
        F.count_if(F.abs("curve_gap") > DISCOUNT_TOLERANCE).alias(
            "discount_mismatches"
        ),
    )


def _find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, without shuffling full rows.

    A scan of the key columns finds the hash buckets that contain duplicates. Keys that differ only
    in a trailing integer column, such as a month, are grouped and counted with a bitmask.
    """
    *prefix_cols, last_col = key
    group_hash = F.xxhash64(*key)
    distinct_count = F.lit(1)
    if isinstance(df.schema[last_col].dataType, IntegralType):
        group_hash = F.xxhash64(
            *prefix_cols, F.floor(F.col(last_col) / MONTHS_PER_MASK)
        )
        bit = F.expr(f"shiftleft(1L, pmod({identifier(last_col)}, {MONTHS_PER_MASK}))")
        distinct_count = F.zeroifnull(F.bit_count(F.bit_or(bit)))
    groups = df.groupBy(group_hash.alias("group")).agg(
        (F.count("*") > distinct_count).alias("repeats")
    )
    buckets = groups.filter("repeats").select(
        F.pmod("group", KEY_BUCKETS).alias("_bucket")
    )
    is_in_bucket = F.pmod(group_hash, KEY_BUCKETS) == F.col("_bucket")
    return df.join(F.broadcast(buckets.distinct()), is_in_bucket, "left_semi")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with row counts and distinct ``content`` counts (``variants``)."""
    return (
        _find_duplicate_candidates(df, key)
        .groupBy(*content)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter("row_count > 1")
    )


def find_duplicate_raw_keys(
    results: DataFrame, cashflows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find duplicate keys in all raw tables. One variant means a reload; more mean a conflict."""
    duplicates_by_table = {
        schemas.RESULTS_RAW: find_duplicate_keys(
            results, schemas.RESULT_KEY, schemas.RESULTS_SCHEMA.names
        ),
        schemas.CASHFLOWS_RAW: find_duplicate_keys(
            cashflows, schemas.CASHFLOW_KEY, schemas.CASHFLOWS_SCHEMA.names
        ),
        schemas.RUN_METADATA_RAW: find_duplicate_keys(
            metadata, ["run_id"], schemas.RUN_METADATA_SCHEMA.names
        ),
    }
    labelled_dfs = [
        df.withColumn("table_name", F.lit(name))
        for name, df in duplicates_by_table.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    ).select(
        "table_name", *schemas.RESULT_KEY, "projection_month", "row_count", "variants"
    )


def compute_projection_coverage(cashflows: DataFrame, results: DataFrame) -> DataFrame:
    """Report each projection's coverage of the 360 months and whether it has matching results.

    Months are aggregated into a few bitmasks, so each projection is one narrow row in the shuffle.
    """
    start_months = range(1, PROJECTION_MONTHS + 1, MONTHS_PER_MASK)
    mask_exprs = [
        f"bit_or(IF(projection_month BETWEEN {start} AND {start + MONTHS_PER_MASK - 1},"
        f" shiftleft(1L, projection_month - {start}), 0L)) AS from_{start}"
        for start in start_months
    ]
    projections = cashflows.groupBy(*PROJECTION_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("projection_month").between(1, PROJECTION_MONTHS)).alias(
            "outside"
        ),
        *map(F.expr, mask_exprs),
    )
    month_count_expr = " + ".join(f"bit_count(from_{start})" for start in start_months)
    # Adding 1 clears a mask's trailing set bits, which represent the months before its first gap.
    first_gap_cases = " ".join(
        f"WHEN bit_count(from_{start}) < {MONTHS_PER_MASK}"
        f" THEN {start} + bit_count(from_{start} & ~(from_{start} + 1))"
        for start in start_months
    )
    result_keys = (
        results.select(*PROJECTION_KEY).distinct().withColumn("is_valued", F.lit(True))
    )
    return projections.join(result_keys, list(PROJECTION_KEY), "left").selectExpr(
        *PROJECTION_KEY,
        "row_count",
        f"bigint({month_count_expr}) AS months_present",
        f"CASE {first_gap_cases} END AS first_missing_month",
        "outside AS out_of_range_rows",
        f"row_count - outside - ({month_count_expr}) AS repeated_rows",
        "is_valued IS NOT NULL AS has_results",
    )


def count_result_rule_violations(results: DataFrame) -> DataFrame:
    """Count violations of each rule, and model points in multiple cohorts, per run."""
    non_negative_cols = (
        "contractual_service_margin",
        "loss_component",
        "risk_adjustment",
    )
    violations = {
        "margin_and_loss": F.expr(
            "contractual_service_margin > 0 AND loss_component > 0"
        ),
        "negative_measures": F.least(*non_negative_cols) < 0,
        "null_measures": F.expr(
            " OR ".join(f"{name} IS NULL" for name in schemas.RESULT_AMOUNTS)
        ),
        "unknown_standard": ~F.col("reporting_standard").isin(
            schemas.IFRS17, schemas.USGAAP
        ),
    }
    point_counts = results.groupBy(*PROJECTION_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        (F.min("cohort_id") != F.max("cohort_id")).alias("is_split"),
    )
    return point_counts.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *violations)),
        F.count_if("is_split").alias("split_model_points"),
    )


def compare_summary_paths(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compare row counts and net liability per cohort key in raw, task-built and derived tables.

    The tasks join each result to previously loaded metadata; the derived table joins to all of it.
    Results are pre-aggregated per load batch and weighted by match count to avoid join fan-out.
    """
    batch_key = ("run_id", "loaded_at", *COHORT_KEY)
    batch_totals = results.groupBy(*batch_key).agg(
        F.count("*").alias("rows"), F.sum(net_liability()).alias("net")
    )
    metadata_versions = metadata.groupBy(
        "run_id", F.col("loaded_at").alias("known_from")
    ).agg(F.count("*").alias("copies"))
    weights = {
        "raw": "1",
        "task": "coalesce(sum(copies) FILTER (WHERE known_from <= loaded_at), 1)",
        "derived": "coalesce(sum(copies), 1)",
    }
    weighted_df = (
        join_lookup(
            batch_totals, metadata_versions, ["run_id"], "left", spread_by=batch_key
        )
        .groupBy(*batch_totals.columns)
        .agg(*(F.expr(f"{weight} AS {path}") for path, weight in weights.items()))
    )
    return (
        weighted_df.groupBy(*COHORT_KEY)
        .agg(
            *(
                F.sum(F.col("rows") * F.col(path)).alias(f"{path}_count")
                for path in weights
            ),
            *(
                total(F.col("net") * F.col(path)).alias(f"{path}_net")
                for path in weights
            ),
        )
        .withColumn("agrees", F.col("raw_count") == F.col("derived_count"))
    )


def compute_reload_overstatement(results: DataFrame) -> DataFrame:
    """Compare row counts and net liability per cohort key between raw and latest-version results.

    Published totals include every loaded row, so the difference is the overstatement from reloads.
    """

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*COHORT_KEY).agg(
            F.count("*").alias(f"{prefix}_count"),
            total(net_liability()).alias(f"{prefix}_net"),
        )

    return (
        aggregate_totals(results, "raw")
        .join(
            aggregate_totals(get_latest_results(results), "latest"),
            list(COHORT_KEY),
            "left",
        )
        .selectExpr(
            *COHORT_KEY,
            "raw_count",
            "coalesce(latest_count, 0) AS latest_count",
            "raw_net",
            "coalesce(latest_net, 0) AS latest_net",
            "raw_net - coalesce(latest_net, 0) AS overstatement",
        )
    )

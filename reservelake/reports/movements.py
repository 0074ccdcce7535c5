"""Liability movement reports across runs, dates, scenarios and reporting standards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.functions.measures import net_liability
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.operators.ordered import assign_range_bucket, with_previous_row
from reservelake.schemas import BASE_SCENARIO, COHORT_KEY, IFRS17, TOTAL, USGAAP
from reservelake.session import materialize
from reservelake.sources.tables import SnapshotTable

COHORT_STANDARD_KEY = ("cohort_id", "reporting_standard")
COMPARISON_MEASURES = ("bel", "csm", "net_liability")
COMPARISON_COLUMNS = (
    "run_id_a",
    "run_id_b",
    *COHORT_STANDARD_KEY,
    *(f"delta_{name}" for name in COMPARISON_MEASURES),
)


def compute_run_deltas(results: DataFrame) -> DataFrame:
    """Compute deltas between consecutive runs (by ``run_id``) for each cohort and standard."""
    totals = results.groupBy(*COHORT_STANDARD_KEY, "run_id").agg(
        F.sum("best_estimate_liability").alias("bel"),
        F.sum("contractual_service_margin").alias("csm"),
        F.sum(net_liability()).alias("net_liability"),
    )
    return compute_run_deltas_from_totals(materialize(totals, "run-totals"))


def compute_run_deltas_from_totals(totals: DataFrame) -> DataFrame:
    """Compute run deltas from stored ``COMPARISON_MEASURES`` sums per cohort, standard and run."""
    lagged_df = with_previous_row(
        totals, COHORT_STANDARD_KEY, "run_id", assign_range_bucket(totals, "run_id")
    )
    return lagged_df.dropna(subset="previous").select(
        F.col("previous.run_id").alias("run_id_a"),
        F.col("run_id").alias("run_id_b"),
        *COHORT_STANDARD_KEY,
        *(
            _delta_from_previous(name).alias(f"delta_{name}")
            for name in COMPARISON_MEASURES
        ),
    )


def write_run_comparison(results: DataFrame, path: str) -> SnapshotTable:
    """Overwrite the comparison table at ``path`` with the output of ``compute_run_deltas``."""
    deltas_df = compute_run_deltas(results).withColumn(
        "computed_at", timestamp_ntz_literal(utc_now())
    )
    table = SnapshotTable(results.sparkSession, path, deltas_df.schema)
    table.write(deltas_df)
    return table


def find_largest_model_point_movements(
    results: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the largest base-scenario model point deltas between runs, per cohort and standard."""
    base_df = results.filter(F.col("scenario_id") == BASE_SCENARIO)
    point_key = (*COHORT_STANDARD_KEY, "model_point_id")
    totals = base_df.groupBy(*point_key, "run_id").agg(
        F.sum(net_liability()).alias("net")
    )
    totals = materialize(totals, "point-totals")
    lagged_df = with_previous_row(
        totals, point_key, "run_id", assign_range_bucket(totals, "run_id")
    )
    deltas_df = lagged_df.dropna(subset="previous").select(
        *point_key,
        F.col("previous.run_id").alias("run_id_a"),
        F.col("run_id").alias("run_id_b"),
        _delta_from_previous("net").alias("delta_net_liability"),
    )
    rank_window = Window.partitionBy(*COHORT_STANDARD_KEY).orderBy(
        F.abs("delta_net_liability").desc(), "model_point_id", "run_id_b"
    )
    # Spark pushes the rank limit below the shuffle, so only each task's top rows are shuffled.
    ranked_df = deltas_df.withColumn("mover_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("mover_rank") <= top_n).select(
        *COHORT_STANDARD_KEY,
        "mover_rank",
        "model_point_id",
        "run_id_a",
        "run_id_b",
        "delta_net_liability",
    )


def compute_movement_by_date(results: DataFrame) -> DataFrame:
    """Compare base-scenario CSM and net liability per cohort with the previous valuation date."""
    totals = (
        results.filter(F.col("scenario_id") == BASE_SCENARIO)
        .groupBy(*COHORT_KEY)
        .agg(
            F.sum("contractual_service_margin").alias("csm"),
            F.sum(net_liability()).alias("net"),
        )
    )
    date_window = Window.partitionBy(*COHORT_STANDARD_KEY).orderBy("valuation_date")
    previous = F.lag(F.struct("valuation_date", "csm", "net")).over(date_window)
    return totals.withColumn("previous", previous).select(
        *COHORT_KEY,
        F.col("csm").cast(TOTAL).alias("total_csm"),
        F.col("net").cast(TOTAL).alias("total_net_liability"),
        F.col("previous.valuation_date").alias("previous_date"),
        _delta_from_previous("csm").alias("csm_change"),
        _delta_from_previous("net").alias("net_liability_change"),
    )


def compute_stress_impacts(results: DataFrame) -> DataFrame:
    """Compare each stress scenario's net liability with the base, per run, cohort and standard."""
    group_cols = ("run_id", *COHORT_STANDARD_KEY)
    is_base = F.col("scenario_id") == BASE_SCENARIO
    totals = results.groupBy(*group_cols, "scenario_id").agg(
        F.sum(net_liability()).alias("net")
    )
    base_net = F.max(F.when(is_base, F.col("net"))).over(
        Window.partitionBy(*group_cols)
    )
    impact = F.col("net") - F.col("base")
    return (
        totals.withColumn("base", base_net)
        .filter(~is_base)
        .select(
            *group_cols,
            "scenario_id",
            F.col("net").cast(TOTAL).alias("net_liability"),
            F.col("base").cast(TOTAL).alias("base_net_liability"),
            impact.cast(TOTAL).alias("impact"),
            F.try_divide(impact.cast("double"), F.abs("base").cast("double")).alias(
                "impact_ratio"
            ),
        )
    )


def reconcile_reporting_standards(results: DataFrame) -> DataFrame:
    """Reconcile IFRS 17 and US GAAP net liability by model point and aggregate per cohort."""
    standard = F.col("reporting_standard")
    pivoted_df = (
        results.filter(standard.isin(IFRS17, USGAAP))
        .groupBy(
            "cohort_id", "valuation_date", "run_id", "scenario_id", "model_point_id"
        )
        .agg(
            F.sum(F.when(standard == IFRS17, net_liability())).alias("ifrs17"),
            F.sum(F.when(standard == USGAAP, net_liability())).alias("usgaap"),
        )
    )
    ifrs17, usgaap = F.col("ifrs17"), F.col("usgaap")
    is_paired = ifrs17.isNotNull() & usgaap.isNotNull()
    return pivoted_df.groupBy("cohort_id", "valuation_date").agg(
        F.count_if(is_paired).alias("paired"),
        F.count_if(usgaap.isNull()).alias("ifrs17_only"),
        F.count_if(ifrs17.isNull()).alias("usgaap_only"),
        F.sum(F.when(is_paired, ifrs17)).cast(TOTAL).alias("ifrs17_net"),
        F.sum(F.when(is_paired, usgaap)).cast(TOTAL).alias("usgaap_net"),
        F.sum(ifrs17 - usgaap).cast(TOTAL).alias("difference"),
        F.max(F.abs(ifrs17 - usgaap)).cast(TOTAL).alias("largest_gap"),
    )


def _delta_from_previous(col_name: str) -> Column:
    return (F.col(col_name) - F.col(f"previous.{col_name}")).cast(TOTAL)

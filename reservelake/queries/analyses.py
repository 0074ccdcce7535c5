"""Actuarial analyses of results, cash flows and runs."""

from pyspark.sql import DataFrame, SparkSession

from reservelake.plans.lake import Lake
from reservelake.queries.inputs import read_table
from reservelake.queries.shared_sql import NET_LIABILITY_SQL
from reservelake.reports import capacity, cashflows, distributions, movements
from reservelake.reports.compute_time import ComputeTimeModel, get_training_runs


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deltas between consecutive runs, per cohort and standard."""
    results_df = read_table(spark, data_dir, "actuarial_results")
    path = Lake.scratch(spark).path("curated", "run_comparison")
    return movements.write_run_comparison(results_df, path).read().drop("computed_at")


COMPARE_RUNS_SQL = f"""
    SELECT lag(run_id) OVER runs AS run_id_a, run_id AS run_id_b, cohort_id, reporting_standard,
        bel - lag(bel) OVER runs AS delta_bel, csm - lag(csm) OVER runs AS delta_csm,
        net - lag(net) OVER runs AS delta_net_liability
    FROM (SELECT run_id, cohort_id, reporting_standard, sum(best_estimate_liability) AS bel,
              sum(contractual_service_margin) AS csm, sum({NET_LIABILITY_SQL}) AS net
          FROM actuarial_results GROUP BY ALL)
    WINDOW runs AS (PARTITION BY cohort_id, reporting_standard ORDER BY run_id)
    QUALIFY run_id_a IS NOT NULL
"""


def model_point_run_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest run-to-run model point changes per cohort and standard."""
    return movements.find_largest_model_point_movements(
        read_table(spark, data_dir, "actuarial_results")
    )


MODEL_POINT_RUN_MOVERS_SQL = f"""
    WITH moves AS (
        SELECT cohort_id, reporting_standard, model_point_id, lag(run_id) OVER runs AS run_id_a,
            run_id AS run_id_b, net - lag(net) OVER runs AS delta_net_liability
        FROM (SELECT cohort_id, reporting_standard, model_point_id, run_id,
                  sum({NET_LIABILITY_SQL}) AS net
              FROM actuarial_results WHERE scenario_id = 'BASE' GROUP BY ALL)
        WINDOW runs AS (PARTITION BY cohort_id, reporting_standard, model_point_id ORDER BY run_id))
    SELECT *, (row_number() OVER (PARTITION BY cohort_id, reporting_standard
        ORDER BY abs(delta_net_liability) DESC, model_point_id, run_id_b))::INT AS mover_rank
    FROM moves WHERE run_id_a IS NOT NULL QUALIFY mover_rank <= 10
"""


def cohort_movement_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's base-scenario CSM and net liability changes between valuation dates."""
    return movements.compute_movement_by_date(
        read_table(spark, data_dir, "actuarial_results")
    )


COHORT_MOVEMENT_BY_DATE_SQL = f"""
    SELECT *, lag(valuation_date) OVER dates AS previous_date,
        total_csm - lag(total_csm) OVER dates AS csm_change,
        total_net_liability - lag(total_net_liability) OVER dates AS net_liability_change
    FROM (SELECT cohort_id, valuation_date, reporting_standard,
              sum(contractual_service_margin) AS total_csm,
              sum({NET_LIABILITY_SQL}) AS total_net_liability
          FROM actuarial_results WHERE scenario_id = 'BASE' GROUP BY ALL)
    WINDOW dates AS (PARTITION BY cohort_id, reporting_standard ORDER BY valuation_date)
"""


def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of each stress scenario on a cohort's net liability within a run."""
    return movements.compute_stress_impacts(
        read_table(spark, data_dir, "actuarial_results")
    )


SCENARIO_SENSITIVITY_SQL = f"""
    WITH totals AS (
        SELECT run_id, cohort_id, reporting_standard, scenario_id,
            sum({NET_LIABILITY_SQL}) AS net_liability
        FROM actuarial_results GROUP BY ALL)
    SELECT s.*, b.net_liability AS base_net_liability, s.net_liability - b.net_liability AS impact,
        impact / nullif(abs(b.net_liability), 0) AS impact_ratio
    FROM totals s LEFT JOIN (FROM totals WHERE scenario_id = 'BASE') b
        USING (run_id, cohort_id, reporting_standard)
    WHERE s.scenario_id <> 'BASE'
"""


def compare_reporting_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile IFRS 17 with US GAAP by model point, aggregated per cohort and date."""
    return movements.reconcile_reporting_standards(
        read_table(spark, data_dir, "actuarial_results")
    )


COMPARE_REPORTING_STANDARDS_SQL = f"""
    WITH units AS (
        SELECT run_id, scenario_id, model_point_id, cohort_id, valuation_date,
            sum({NET_LIABILITY_SQL}) FILTER (reporting_standard = 'IFRS17') AS ifrs,
            sum({NET_LIABILITY_SQL}) FILTER (reporting_standard = 'USGAAP') AS gaap
        FROM actuarial_results WHERE reporting_standard IN ('IFRS17', 'USGAAP') GROUP BY ALL)
    SELECT cohort_id, valuation_date, count(ifrs - gaap) AS paired,
        count(*) FILTER (gaap IS NULL) AS ifrs17_only,
        count(*) FILTER (ifrs IS NULL) AS usgaap_only,
        sum(ifrs) FILTER (gaap IS NOT NULL) AS ifrs17_net,
        sum(gaap) FILTER (ifrs IS NOT NULL) AS usgaap_net,
        sum(ifrs - gaap) AS difference, max(abs(ifrs - gaap)) AS largest_gap
    FROM units GROUP BY ALL
"""


def approx_distinct_model_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct model points in each cohort total, which the row count overstates."""
    return distributions.estimate_distinct_model_points(
        read_table(spark, data_dir, "actuarial_results")
    )


def approx_liability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of net liability per date, standard and scenario."""
    return distributions.estimate_liability_percentiles(
        read_table(spark, data_dir, "actuarial_results")
    )


def cashflow_present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the present values of each model point's projected cash flows."""
    return cashflows.compute_present_values(
        read_table(spark, data_dir, "cashflow_projections")
    )


_DISCOUNTED_SUMS_SQL = ", ".join(
    f"round(sum({flow_column}::DECIMAL(24,2) * discount_factor), 2) AS {name}"
    for name, flow_column in cashflows.PRESENT_VALUES.items()
)
CASHFLOW_PRESENT_VALUES_SQL = f"""
    SELECT run_id, model_point_id, count(*) AS row_count, {_DISCOUNTED_SUMS_SQL}
    FROM cashflow_projections GROUP BY ALL
"""


def cohort_cashflow_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly cash flow run-off per run and cohort."""
    return cashflows.compute_yearly_runoff(
        read_table(spark, data_dir, "cashflow_projections"),
        read_table(spark, data_dir, "actuarial_results"),
    )


COHORT_CASHFLOW_RUNOFF_SQL = """
    WITH years AS (
        SELECT run_id, coalesce(least_cohort, 'UNASSIGNED') AS cohort_id,
            ceil(projection_month / 12)::INT AS projection_year,
            count(DISTINCT model_point_id) AS model_points, sum(premium_inflow) AS total_premium,
            sum(claim_outflow) AS total_claims, sum(net_cashflow) AS total_net
        FROM cashflow_projections NATURAL LEFT JOIN (
            SELECT run_id, model_point_id, min(cohort_id) AS least_cohort
            FROM actuarial_results GROUP BY ALL)
        WHERE projection_month BETWEEN 1 AND 360 GROUP BY ALL)
    SELECT *, sum(coalesce(total_net, 0))
        OVER (PARTITION BY run_id, cohort_id ORDER BY projection_year) AS cumulative_net
    FROM years
"""


def break_even_discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat annual discount rate at which each projection's net present value is zero."""
    return cashflows.compute_break_even_rates(
        read_table(spark, data_dir, "cashflow_projections")
    )


def run_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's compute seconds per result row and per node."""
    return capacity.compute_unit_costs(
        read_table(spark, data_dir, "run_metadata"),
        read_table(spark, data_dir, "actuarial_results"),
    )


RUN_UNIT_COSTS_SQL = """
    SELECT *, total_compute_seconds / nullif(result_rows, 0) AS seconds_per_row,
        total_compute_seconds / nullif(node_count, 0) AS seconds_per_node
    FROM (SELECT run_id, total_compute_seconds, node_count,
              (SELECT count(*) FROM actuarial_results r WHERE r.run_id = m.run_id) AS result_rows
          FROM run_metadata m
          QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loaded_at DESC,
              total_compute_seconds DESC NULLS LAST, node_count DESC NULLS LAST) = 1)
"""


def learn_run_compute_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the compute time model, then compare each completed run with its prediction."""
    training_df = get_training_runs(read_table(spark, data_dir, "run_metadata"))
    model = ComputeTimeModel.fit(training_df)
    model.save(spark, Lake.scratch(spark).path("analytics", "compute_time_model"))
    return model.assess(training_df)

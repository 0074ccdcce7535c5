"""DuckDB SQL fragments shared by the ``*_SQL`` constants of multiple queries."""

NET_LIABILITY_SQL = """(coalesce(best_estimate_liability::DECIMAL(20,2), 0)
    + coalesce(risk_adjustment, 0) + coalesce(contractual_service_margin, 0))::DECIMAL(20,2)"""

CSM_RATIO_SQL = "contractual_service_margin / nullif(present_value_future_cashflows, 0)"

# {a} / {b} for integers, rounded half away from zero. DuckDB's / operator returns doubles.
ROUNDED_QUOTIENT_SQL = """(sign({a}) * sign({b}) * (
    (2 * abs({a})::HUGEINT + abs({b})::HUGEINT) // nullif(2 * abs({b})::HUGEINT, 0)
))::DECIMAL(32,0)"""

_RATIO_UNITS_SQL = ROUNDED_QUOTIENT_SQL.format(
    a="contractual_service_margin::DECIMAL(28,2) * 1000000",
    b="present_value_future_cashflows::DECIMAL(28,2) * 100",
)
ROUNDED_CSM_RATIO_SQL = f"TRY_CAST({_RATIO_UNITS_SQL} * 0.0001 AS DECIMAL(8,4))"

# Enrich the {results} relation with run metadata and derived measures.
ENRICHED_SQL_TEMPLATE = f"""
    SELECT r.run_id, scenario_id, model_point_id, cohort_id, valuation_date, reporting_standard,
        present_value_future_cashflows, contractual_service_margin, loss_component, risk_adjustment,
        best_estimate_liability, insurance_revenue, insurance_service_expense,
        model_version, status AS run_status, total_compute_seconds AS run_duration_sec,
        {NET_LIABILITY_SQL} AS net_liability, {CSM_RATIO_SQL} AS csm_ratio
    FROM {{results}} r LEFT JOIN run_metadata m ON m.run_id = r.run_id
"""
ENRICHED_SQL = ENRICHED_SQL_TEMPLATE.format(results="actuarial_results")

COHORT_TOTALS_SQL = """
    cohort_id, valuation_date, reporting_standard, count(*) AS model_point_count,
    sum(best_estimate_liability) AS total_bel, sum(risk_adjustment) AS total_ra,
    sum(contractual_service_margin) AS total_csm, sum(net_liability) AS total_net_liability,
    sum(insurance_revenue) AS total_revenue, sum(insurance_service_expense) AS total_expense
"""

# Sum the integer parts exactly, because ``avg`` loses precision when large ratios cancel out.
MEAN_RATIO_SQL = """(sum(trunc(csm_ratio)::HUGEINT) + sum(csm_ratio - trunc(csm_ratio)))
    / count(csm_ratio)"""

# Cohort summary templates over the {enriched} subquery, with unrounded and rounded mean ratios.
SUMMARY_SQL_TEMPLATE = f"""
    SELECT {COHORT_TOTALS_SQL}, {MEAN_RATIO_SQL} AS avg_csm_ratio FROM ({{enriched}}) GROUP BY ALL
"""
_MEAN_UNITS_SQL = ROUNDED_QUOTIENT_SQL.format(
    a="sum(csm_ratio) * 10000", b="count(csm_ratio)"
)
ROUNDED_SUMMARY_SQL_TEMPLATE = f"""
    SELECT {COHORT_TOTALS_SQL}, ({_MEAN_UNITS_SQL} * 0.0001)::DECIMAL(8,4) AS avg_csm_ratio
    FROM ({{enriched}}) GROUP BY ALL
"""
SUMMARY_SQL = SUMMARY_SQL_TEMPLATE.format(enriched=ENRICHED_SQL)

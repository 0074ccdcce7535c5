"""Generate synthetic model output of any size for load tests and demos."""

import math
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake import schemas
from reservelake.functions.draws import RandomSampler
from reservelake.functions.measures import discount_factor
from reservelake.functions.times import timestamp_ntz_literal
from reservelake.layout.file_size import RECOMMENDED_FILE_SIZE
from reservelake.loading.feeds import BULK_FEEDS, Feed
from reservelake.loading.parsing import read_records
from reservelake.schemas import PROJECTION_MONTHS, TIMESTAMP
from reservelake.session import run_concurrently
from reservelake.sources.stage import Stage
from reservelake.sources.text_files import write_text_files

# Possible values for generated rows.
COHORTS = ("COH-LIFE-001", "COH-LIFE-002", "COH-ANN-001", "COH-ANN-002", "COH-DIS-001")
SCENARIOS = ("BASE", "STRESS_UP", "STRESS_DOWN", "ADVERSE", "FAVORABLE")
STANDARDS = (schemas.IFRS17, schemas.USGAAP)
MODEL_VERSIONS = ("v4.2.1", "v4.3.0", "v4.3.1")
NODE_COUNTS = (8, 16, 32, 64)
FIRST_VALUATION_DATE = date(2025, 12, 31)
DAYS_BETWEEN_RUNS = 90

# Measured sizes of a sample row in a large Snappy-compressed Parquet file.
BYTES_PER_RESULT = 38
BYTES_PER_CASHFLOW = 21
MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class Sample:
    """Size settings for a sample dataset. Output is deterministic for a given seed.

    Cash flows are generated for the first ``projected_points`` model points (10% by default).
    Column types match the compute farm's files: dates are strings and amounts are doubles.
    """

    model_points: int
    runs: int = 3
    scenarios: int = 3
    projected_points: int | None = None
    seed: int = 42
    file_bytes: int = RECOMMENDED_FILE_SIZE.most

    def __post_init__(self) -> None:
        if not 1 <= self.scenarios <= len(SCENARIOS):
            raise ValueError(f"A sample has 1 to {len(SCENARIOS)} scenarios.")
        if self.runs < 1:
            raise ValueError("A sample has at least one run.")

    def results(self, spark: SparkSession) -> DataFrame:
        """Generate one result per run, model point, scenario and reporting standard."""
        rows_per_point = self.scenarios * len(STANDARDS)
        grid_df = self._grid(spark, self.model_points, rows_per_point, BYTES_PER_RESULT)
        point_rng = RandomSampler(self.seed, "run", "point")
        row_rng = RandomSampler(self.seed, "run", "point", "item")

        def sample_fraction(
            name: str, base_column: str, low: float, high: float
        ) -> Column:
            return _round_to_places(
                F.col(base_column) * row_rng.uniform(name, low, high)
            ).alias(name)

        pv_column = "present_value_future_cashflows"
        valuation_date = (
            f"DATE '{FIRST_VALUATION_DATE}' + int(run * {DAYS_BETWEEN_RUNS})"
        )
        return (
            grid_df.withColumn(
                pv_column, _round_to_places(row_rng.uniform(pv_column, 50_000, 500_000))
            )
            .select(
                "*",
                sample_fraction("best_estimate_liability", pv_column, 0.85, 1.05),
                sample_fraction("risk_adjustment", pv_column, 0.02, 0.08),
                sample_fraction("insurance_revenue", pv_column, 0.03, 0.10),
                sample_fraction("margin", pv_column, -0.05, 0.20),
            )
            .select(
                "*",
                sample_fraction(
                    "insurance_service_expense", "insurance_revenue", 0.40, 0.80
                ),
                F.expr("IF(margin > 0, margin, 0) AS contractual_service_margin"),
                F.expr("IF(margin < 0, -margin, 0) AS loss_component"),
                F.lit([*SCENARIOS])[F.expr(f"item div {len(STANDARDS)}")].alias(
                    "scenario_id"
                ),
                F.lit([*STANDARDS])[F.col("item") % len(STANDARDS)].alias(
                    "reporting_standard"
                ),
                point_rng.choice("cohort", COHORTS).alias("cohort_id"),
                F.expr(f"string({valuation_date}) AS valuation_date"),
            )
            .select(*schemas.RESULTS_SCHEMA.names)
        )

    def cashflows(self, spark: SparkSession) -> DataFrame:
        """Generate 360 months per run and projected model point; premiums fall and claims rise."""
        if self.projected_points is None:
            num_points = math.ceil(self.model_points / 10)
        else:
            num_points = min(self.projected_points, self.model_points)
        grid_df = self._grid(spark, num_points, PROJECTION_MONTHS, BYTES_PER_CASHFLOW)
        point_rng = RandomSampler(self.seed, "run", "point")
        row_rng = RandomSampler(self.seed, "run", "point", "item")
        month = F.col("item") + 1

        def add_noise(name: str, expected: Column, spread: float) -> Column:
            return _round_to_places(
                expected * row_rng.uniform(name, 1 - spread, 1 + spread)
            ).alias(name)

        premium = point_rng.uniform("premium", 500, 5_000) * (1 - month / 432)
        claim = point_rng.uniform("claim", 200, 3_000) * (1 + month / 1_200)
        net_cashflow = F.expr(
            "premium_inflow - claim_outflow - expense_outflow + investment_income"
        )
        return (
            grid_df.select(
                "*",
                month.alias("projection_month"),
                _round_to_places(discount_factor(month), places=8).alias(
                    "discount_factor"
                ),
                add_noise("premium_inflow", premium, 0.1),
                add_noise("claim_outflow", claim, 0.2),
                add_noise(
                    "expense_outflow", point_rng.uniform("expense", 50, 500), 0.1
                ),
            )
            .select(
                "*", add_noise("investment_income", F.col("premium_inflow") * 0.03, 0.2)
            )
            .withColumn("net_cashflow", _round_to_places(net_cashflow))
            .select(*schemas.CASHFLOWS_SCHEMA.names)
        )

    def run_metadata(self, spark: SparkSession, now: datetime) -> DataFrame:
        """Generate one completed record per run, starting within the two days before ``now``."""
        run_rng = RandomSampler(self.seed, "run")
        start_ts = timestamp_ntz_literal(now) - F.make_dt_interval(
            hours=run_rng.whole("hours_ago", 1, 48)
        )
        duration_sec = run_rng.whole("duration", 300, 7_200)
        node_count = run_rng.choice("nodes", NODE_COUNTS)
        rows_per_run = self.model_points * self.scenarios * len(STANDARDS)
        return (
            spark.range(self.runs)
            .toDF("run")
            .select(
                _format_id("RUN-", "run", 3).alias("run_id"),
                start_ts.alias("run_start_ts"),
                (start_ts + F.make_dt_interval(secs=duration_sec)).alias("run_end_ts"),
                F.lit(schemas.COMPLETED).alias("status"),
                run_rng.choice("version", MODEL_VERSIONS).alias("model_version"),
                F.lit(self.scenarios).alias("scenario_count"),
                F.lit(rows_per_run).cast("bigint").alias("model_point_count"),
                node_count.alias("node_count"),
                (duration_sec * node_count)
                .cast("bigint")
                .alias("total_compute_seconds"),
            )
        )

    def _grid(
        self, spark: SparkSession, num_points: int, rows_per_point: int, row_bytes: int
    ) -> DataFrame:
        """Generate zero-based ``run``, ``point`` and ``item`` indexes, one partition per output file."""
        rows_per_run = num_points * rows_per_point
        files_per_run = math.ceil(rows_per_run * row_bytes / self.file_bytes)
        if files_per_run <= 1:
            # A run is too small to fill a file anyway, so split it across cores for parallelism.
            cores_per_run = spark.sparkContext.defaultParallelism // self.runs
            files_per_run = max(
                1, min(cores_per_run, rows_per_run // MIN_ROWS_PER_FILE)
            )
        return (
            spark.range(0, self.runs * rows_per_run, 1, self.runs * files_per_run)
            .selectExpr(
                f"id div {rows_per_run} AS run",
                f"id % {rows_per_run} div {rows_per_point} AS point",
                f"id % {rows_per_point} AS item",
            )
            .withColumn("run_id", _format_id("RUN-", "run", 3))
            .withColumn("model_point_id", _format_id("MP-", "point", 5))
        )


def write_results(stage: Stage, sample: Sample) -> None:
    """Write the sample results as Parquet, partitioned by run."""
    _write_partitioned_by_run(
        sample.results(stage.spark), f"{stage.root}/actuarial_results"
    )


def write_cashflows(stage: Stage, sample: Sample) -> None:
    """Write the sample cash flows as Parquet, partitioned by run."""
    _write_partitioned_by_run(
        sample.cashflows(stage.spark), f"{stage.root}/cashflow_projections"
    )


def write_run_metadata(stage: Stage, sample: Sample, now: datetime) -> None:
    """Write ``run_metadata.csv`` with its fields in table order."""
    field_exprs = [
        (
            f"replace(string({field.name}), ' ', 'T') || 'Z'"
            if field.dataType == TIMESTAMP
            else field.name
        )
        for field in schemas.RUN_METADATA_SCHEMA
    ]
    lines_df = sample.run_metadata(stage.spark, now.replace(microsecond=0)).selectExpr(
        "'run_metadata.csv' AS file_path",
        f"'{','.join(schemas.RUN_METADATA_SCHEMA.names).upper()}' AS header",
        "bigint(substring_index(run_id, '-', -1)) AS line_no",
        f"concat_ws(',', {', '.join(field_exprs)}) AS line_text",
    )
    write_text_files(lines_df, stage)


def write_sample_files(stage: Stage, sample: Sample, now: datetime) -> DataFrame:
    """Write all three datasets and return their row and file counts as read by the loaders."""
    spark = stage.spark
    run_concurrently(
        spark,
        *(partial(job, stage, sample) for job in (write_results, write_cashflows)),
    )
    write_run_metadata(stage, sample, now)

    def count_rows_per_file(feed: Feed) -> DataFrame:
        table_name = F.lit(feed.table_name).alias("table_name")
        records_df = read_records(stage, feed, values=["run_id"])
        return records_df.groupBy("run_id", table_name, "file_path").count()

    count_dfs = run_concurrently(
        spark, *(partial(count_rows_per_file, feed) for feed in BULK_FEEDS)
    )
    table_names = F.explode(F.lit([feed.table_name for feed in BULK_FEEDS]))
    zero_counts_df = sample.run_metadata(spark, now).select(
        "run_id", table_names, F.lit(None), F.lit(0)
    )
    return (
        reduce(DataFrame.union, [*count_dfs, zero_counts_df])
        .groupBy("run_id", "table_name")
        .agg(
            F.sum("count").alias("row_count"), F.count("file_path").alias("file_count")
        )
    )


def _round_to_places(value: Column, places: int = 2) -> Column:
    # Spark's round() converts via strings and is much slower. Random values have no ties to break.
    return F.rint(value * 10**places) / 10**places


def _format_id(prefix: str, index_column: str, min_digits: int) -> Column:
    number_sql = f"string({index_column} + 1)"
    return F.expr(
        f"'{prefix}' || lpad({number_sql}, greatest({min_digits}, length({number_sql})), '0')"
    )


def _write_partitioned_by_run(df: DataFrame, output_dir: str) -> None:
    df.withColumn("run", F.col("run_id")).write.partitionBy("run").parquet(output_dir)

"""Queries that generate load-test data with the same model point count as the raw results."""

from pyspark.sql import DataFrame, SparkSession

from reservelake.loading import feeds
from reservelake.loading.parsing import read_records
from reservelake.plans import sample_data
from reservelake.queries.inputs import REPORT_TIME, read_table
from reservelake.session import make_scratch_path
from reservelake.sources.stage import Stage, paginate_files, process_file_groups


def generate_sample_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write result files for three runs, and return their rows as parsed by the loader."""
    stage, config = _create_stage_and_sample_config(spark, data_dir)
    sample_data.write_results(stage, config)
    return _read_generated_files(stage, feeds.RESULTS)


def generate_sample_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 360-month cash flow files for 10% of the model points, and return their rows."""
    stage, config = _create_stage_and_sample_config(spark, data_dir)
    sample_data.write_cashflows(stage, config)
    return _read_generated_files(stage, feeds.CASHFLOWS)


def generate_sample_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata file for the sample runs, and return its rows as parsed by the loader."""
    stage, config = _create_stage_and_sample_config(spark, data_dir)
    sample_data.write_run_metadata(stage, config, REPORT_TIME)
    return read_records(stage, feeds.RUN_METADATA).select(
        *feeds.RUN_METADATA.schema.names
    )


def write_load_test_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full sample dataset to a stage, and return row and file counts per run."""
    return sample_data.write_sample_files(
        *_create_stage_and_sample_config(spark, data_dir), REPORT_TIME
    )


def _create_stage_and_sample_config(
    spark: SparkSession, data_dir: str
) -> tuple[Stage, sample_data.Sample]:
    model_points = (
        read_table(spark, data_dir, "actuarial_results")
        .select("model_point_id")
        .distinct()
    )
    return Stage(spark, make_scratch_path(spark, "sample")), sample_data.Sample(
        model_points.count()
    )


def _read_generated_files(stage: Stage, feed: feeds.Feed) -> DataFrame:
    """Read newly generated Parquet files, which need no validation and so no materialized copy."""
    file_groups = paginate_files(stage.matching(feed.pattern))
    records = process_file_groups(
        file_groups, lambda files: feed.file_format.read(stage, files, feed.schema)
    )
    return (records or read_records(stage, feed)).select(*feed.schema.names)

"""End-to-end pipeline tests using the library API and the CLI."""

import pytest

from reservelake import cli
from reservelake.loading import feeds
from reservelake.operators.enrichment import EnrichedTable
from reservelake.operators.summary import SummaryTable
from reservelake.plans import flows, throughput
from tests.building import SimulatedStop, stop, values

# Synthetic test data.
METADATA_LINE = "R1,2026-01-31T08:05:00Z,,COMPLETED,,,,,"


@pytest.fixture
def command(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        cli.main(["--output", output_path, *map(str, args)])
        return spark.read.parquet(output_path)

    return run_command


def test_raw_load_reports_existing_loaded_and_rejected_row_counts(stage, lake):
    stage.put_results("a", {}, {}, {"run": None})
    stage.put_lines("run_metadata.csv", "header", METADATA_LINE, "")
    columns = ("table_name", "rows_before", "rows_loaded", "rows_rejected", "row_count")

    assert values(flows.load_raw_tables(stage, lake), *columns) == [
        ("ACTUARIAL_RESULTS_RAW", 0, 2, 1, 2),
        ("CASHFLOW_PROJECTIONS_RAW", 0, 0, 0, 0),
        ("RUN_METADATA_RAW", 0, 1, 1, 1),
    ]
    assert values(flows.load_raw_tables(stage, lake), *columns[1:]) == [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
        (2, 0, 0, 2),
    ]


def test_batch_pipeline_recovers_from_interruption_at_each_layer(
    stage, lake, monkeypatch
):
    stage.put_results("a", {"bel": 1}, {"bel": 2})
    stage.put_lines("run_metadata.csv", "header", METADATA_LINE)
    for layer in (EnrichedTable, SummaryTable):
        with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
            patch.setattr(layer, "committing", stop)
            flows.load_and_publish(stage, lake)
    assert values(
        flows.load_and_publish(stage, lake), "model_point_count", "total_bel"
    ) == [(2, 3)]

    stage.put_results("b", {"bel": 4})
    assert values(
        flows.load_and_publish(stage, lake), "model_point_count", "total_bel"
    ) == [(3, 7)]


def test_load_modes_are_benchmarked_on_same_workload(stage):
    stage.put_results("a", {}, {"run": None})
    stage.put_results("b", {})

    trials = (
        throughput.compare_load_modes(stage, [feeds.RESULTS])
        .orderBy("load_mode")
        .collect()
    )

    assert [trial.load_mode for trial in trials] == ["BULK", "CONTINUOUS"]
    for trial in trials:
        assert (trial.file_count, trial.rows_loaded, trial.rows_rejected) == (2, 2, 1)
        assert trial.rows_per_sec == pytest.approx(2 / trial.elapsed_sec)
    assert [trial.commits for trial in trials] == [1, 2]
    assert 0 < trials[1].max_latency_sec < trials[1].elapsed_sec
    assert trials[0].credits == pytest.approx(trials[0].elapsed_sec / 3600 * 16)
    assert trials[1].credits == pytest.approx(2 * 0.06 / 1000)


def test_generated_files_are_published_by_batch_and_streaming_pipelines(
    command, tmp_path
):
    stage = tmp_path / "stage"
    lake = tmp_path / "lake"
    command("generate", stage, "--model-points", 10, "--runs", 2)
    assert sum(values(command("status", stage, lake), "pending_files")) == 5

    assert (
        values(command("load", "results", stage, lake), "status", "row_count")
        == [("LOADED", 60)] * 2
    )
    command("stream", stage, lake, "--once")
    batch_df = command("run", stage, lake)
    stream_df = command(
        "sql", lake, "SELECT * FROM analytics.VW_COHORT_SUMMARY", "--derived"
    )

    summary_columns = ("cohort", "valuation_date", "standard", "total_net_liability")
    assert sum(values(batch_df, "model_point_count")) == 120
    assert values(batch_df, *summary_columns) == values(stream_df, *summary_columns)
    assert (
        values(command("status", stage, lake), "pending_files", "failed_loads")
        == [(0, 0)] * 3
    )
    assert command("errors", "cashflows", lake).isEmpty()
    assert command("heal", lake).isEmpty()
    assert command("refresh", stage, lake, "RUN_METADATA_PIPE").isEmpty()
    assert (
        sum(
            values(
                command("cluster", "results", lake, tmp_path / "sorted"), "row_count"
            )
        )
        == 120
    )


def test_stage_commands_and_named_queries_run(command, stage, tmp_path, data_dir):
    stage.put_results("results/day/a", {})
    stage.put_lines("results.csv.gz", "header", "too short", "as well")

    assert sum(values(command("inventory", stage.folder), "file_count")) == 2
    assert values(command("validate", "legacy-results", stage.folder), "line_no") == [
        2,
        3,
    ]
    assert (
        command("rechunk", stage.folder, tmp_path / "pieces", "--lines", 1).count() == 2
    )
    assert command("compact", "results", stage.folder, tmp_path / "merged").count() == 1
    assert command("query", "raw_table_row_counts", data_dir).count() == 3

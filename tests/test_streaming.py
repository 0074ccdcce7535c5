"""Tests that streaming output is independent of arrival order, batching and restarts."""

import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reservelake.loading import feeds
from reservelake.loading.loader import Loader
from reservelake.operators.enrichment import (
    ENRICHED_COLUMNS,
    append_new_results,
    enrich,
    backfill_late_metadata,
)
from reservelake.operators.summary import SUMMARY_COLUMNS, summarize
from reservelake.plans.flows import build_continuous_flow, build_derived_tables_flow
from reservelake.publishing.views import DETAIL_VIEW, SUMMARY_VIEW
from reservelake.reports import jobs
from reservelake.schemas import METERING_SCHEMA
from reservelake.sources.tables import ROWS
from reservelake.streaming.current_runs import CurrentRuns
from reservelake.streaming.job import Flow
from reservelake.streaming.pipes import Pipe, StageWatcher
from reservelake.streaming.quota import QuotaMonitor
from reservelake.streaming.readiness import FIRST_LOADS, RunReadiness
from reservelake.streaming.tasks import EnrichmentTasks
from tests.building import (
    create_external_raw_table,
    timestamp_at,
    create_dataframe,
    metadata,
    results,
    stop,
    values,
)
from tests.comparing import assert_same_rows


def crash_and_restart(job):
    """Fail the job after it commits a batch but before Spark checkpoints it, then restart it."""
    original_process = job.process
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job, "process", lambda batch, step: stop(original_process(batch, step))
        )
        job.catch_up()
    assert job.state() == "FAILED" and "SimulatedStop" in str(job.query.exception())
    job.catch_up()


def test_pipe_backfills_skips_invalid_files_and_resumes(stage, lake):
    table = lake.raw(feeds.RESULTS)
    stage.put_results("bulk", {"run": "bulk"})
    Loader(stage, feeds.RESULTS, table).load()
    stage.put_results("waiting", {"run": "waiting"})
    stage.put_results("spoilt", {"run": "spoilt"}, {"run": None})
    pipe = Pipe(stage, feeds.RESULTS, table)

    crash_and_restart(pipe)
    stage.put_results("new/folder/late", {"run": "late"})
    Pipe(stage, feeds.RESULTS, table).catch_up()

    assert values(table.read(), "run") == ["bulk", "late", "waiting"]
    assert values(table.ledger(), "pipe_name", "status") == [
        (None, "LOADED"),
        *((pipe.name, status) for status in ("LOADED", "LOADED", "LOAD_FAILED")),
    ]

    stage.put_results("spoilt", {"run": "repaired"})
    assert values(pipe.refresh(), "status") == ["LOADED"]


def test_running_pipes_share_one_watcher_and_load_corrected_files(stage, lake):
    def wait_for(commit):
        deadline = time.monotonic() + 120
        while pipes[0].table.last_commit() < commit:
            assert time.monotonic() < deadline and not pipes[0].error()
            time.sleep(0.1)

    watcher = StageWatcher(stage)
    source_feeds = (feeds.RESULTS, feeds.RUN_METADATA)
    pipes = [
        Pipe(stage, feed, lake.raw(feed), watcher=watcher) for feed in source_feeds
    ]
    stage.put_lines("run_metadata.csv", "header")
    with Flow(*pipes).running(interval_sec=0.5):
        assert len(stage.spark.streams.active) == 3
        path = stage.put_results("a", {"run": None})
        wait_for(commit=0)
        stage.put_results("a", {"run": "repaired"})
        wait_for(commit=1)
        assert pipes[0].refresh().isEmpty()
        Flow(*pipes).wait_until_current()

    assert values(pipes[0].table.read(), "run") == ["repaired"]
    assert [values(pipe.arrivals.read(), "file_path") for pipe in pipes] == [
        [path, path],
        ["run_metadata.csv"],
    ]
    assert not stage.spark.streams.active


def test_updating_one_run_reads_only_its_commits(
    spark, lake, raw_results, raw_metadata
):
    refresh_job = build_derived_tables_flow(raw_results, raw_metadata, lake).jobs[0]
    readiness_job = RunReadiness(
        raw_results, raw_metadata, lake.path("curated", "readiness")
    )
    for run in ("R0", "R1", "R2"):
        raw_results.add(results(spark, {"run": run}))
        append_new_results(raw_results, metadata(spark), lake.enriched)
        Flow(refresh_job, readiness_job).catch_up()
    part_by_index = {
        lake.enriched.index: ROWS,
        refresh_job.table.index: ROWS,
        readiness_job.index: FIRST_LOADS,
    }
    for index, part in part_by_index.items():
        index.entries()
        for commit in (0, 2):
            part_dir = Path(index.table.folder(commit, part).removeprefix("file:"))
            # Add a corrupt Parquet file so that any job reading this commit fails.
            (part_dir / "broken.parquet").write_bytes(b"not to be read")

    raw_metadata.add(
        metadata(spark, {"model_point_count": 1, "loaded_at": timestamp_at(days=1)})
    )
    backfill_late_metadata(lake.enriched, raw_metadata.read())
    Flow(refresh_job, readiness_job).catch_up()

    for silver in (lake.enriched, refresh_job.table):
        assert values(silver.committed_after(2), "run", "run_status") == [
            ("R1", "COMPLETED")
        ]
    assert values(readiness_job.table.read().dropna(), "run", "ready_at") == [
        ("R1", timestamp_at(days=1))
    ]


def test_progress_log_records_every_batch_and_failed_suspended_and_idle_streams(
    spark, stage, lake, raw_results, raw_metadata, configure, monkeypatch
):
    configure("spark.sql.streaming.numRecentProgressUpdates", "1")
    log = lake.progress_log
    pipe = Pipe(stage, feeds.RESULTS, lake.raw(feeds.RESULTS))
    tasks = EnrichmentTasks(raw_results, raw_metadata, lake.job_log, lake.enriched)
    pipe.files_per_batch = 1
    log.watch([pipe, tasks])
    stage.put("other.log", b"not the pipe's")
    for row_count in (1, 2, 3):
        stage.put_results(f"file{row_count}", *[{}] * row_count)
    pipe.catch_up()
    log.record([pipe])
    stage.put_results("last", {})
    monkeypatch.setattr(pipe, "process", stop)
    with pytest.raises(StreamingQueryException):
        pipe.catch_up()
    with Flow(tasks).running(interval_sec=0.2):
        log.record([pipe, tasks])
        raw_results.add(results(spark, {}, {}))
        tasks.wait_until_current()

    batches_df = log.read().filter("entry_kind = 'BATCH' AND lag_sec >= duration_sec")
    assert values(batches_df, "stream_name", "input_files", "input_rows") == [
        *(
            (pipe.name, 1, row_count)
            for row_count in values(pipe.table.ledger(), "row_count")
        ),
        (tasks.name, 1, 2),
    ]
    states_df = log.read().filter("entry_kind = 'STATE'")
    assert values(states_df, "stream_name", "state") == [
        (pipe.name, "FAILED"),
        (pipe.name, "SUSPENDED"),
        (tasks.name, "RUNNING"),
    ]
    assert "SimulatedStop" in values(states_df, "error_message")[-1]


def test_recovers_from_failure_between_enrichment_and_summary(
    spark, lake, raw_results, raw_metadata
):
    tasks = EnrichmentTasks(
        raw_results, raw_metadata, lake.job_log, lake.enriched, lake.summary
    )
    raw_results.add(results(spark, {"bel": 1}))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.summary, "follow", stop)
        tasks.catch_up()
    assert lake.enriched.read().count() == 1 and lake.summary.is_new()

    raw_metadata.add(metadata(spark, {"loaded_at": timestamp_at(days=1)}))
    raw_results.add(results(spark, {"bel": 10, "loaded_at": timestamp_at(days=2)}))
    tasks.catch_up()
    execution_count = lake.job_log.read().count()
    tasks.catch_up()

    assert values(lake.enriched.read(), "bel", "run_status") == [
        (1, None),
        (10, "COMPLETED"),
    ]
    assert values(lake.summary.read(), "model_point_count", "total_bel") == [(2, 11)]
    assert lake.job_log.read().count() == execution_count
    outcomes_df = jobs.summarize_chain_outcomes(lake.job_log.read()).selectExpr(
        "sum(completed)", "sum(stalled)"
    )
    assert tuple(outcomes_df.first()) == (2, 1)


def test_tasks_and_batch_jobs_cannot_write_to_same_table(
    lake, raw_results, raw_metadata
):
    EnrichmentTasks(raw_results, raw_metadata, lake.job_log, lake.enriched)
    with pytest.raises(RuntimeError, match="is fed by"):
        append_new_results(raw_results, raw_metadata.read(), lake.enriched)


def test_task_flow_totals_are_unchanged_with_one_file_per_batch(
    spark, stage, lake, raw_metadata
):
    raw_metadata.add(metadata(spark, {}, {}))
    for amount in (1, 10):
        stage.put_results(f"file{amount}", {"bel": amount})
    flow = build_continuous_flow(stage, lake, raw_metadata, derived=False)
    for job in flow:
        job.files_per_batch = 1

    flow.catch_up()

    assert lake.summary.last_commit() == 1
    assert values(spark.table(SUMMARY_VIEW), "model_point_count", "total_bel") == [
        (4, 22)
    ]


def test_summary_is_unchanged_if_enrichment_fails(
    spark, lake, raw_results, raw_metadata
):
    tasks = EnrichmentTasks(
        raw_results, raw_metadata, lake.job_log, lake.enriched, lake.summary
    )
    raw_results.add(results(spark, {}))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.enriched, "write", stop)
        tasks.catch_up()

    assert lake.summary.is_new()
    assert values(lake.job_log.read(), "job_name", "job_state", "error_code") == [
        ("TASK_ENRICH_RESULTS", "FAILED", "SimulatedStop")
    ]


def test_derived_tables_match_full_recompute_after_every_refresh(
    spark, lake, raw_results, raw_metadata
):
    def build_result_rows(*runs):
        return [{"run": run, "cohort": run, "csm": 3, "pv": 7} for run in runs]

    flow = build_derived_tables_flow(raw_results, raw_metadata, lake)
    lake.publish_detail(derived=True)
    batches = [
        (build_result_rows("late", "late", "never"), []),
        ([], [{"run": "late"}, {"run": "late"}, {"run": "early"}]),
        (
            build_result_rows("late", "early", "along"),
            [{"run": "late", "status": "AGAIN"}, {"run": "along"}],
        ),
    ]
    for batch_index, (new_results, new_metadata) in enumerate(batches):
        if new_results:
            raw_results.add(results(spark, *new_results))
        if new_metadata:
            raw_metadata.add(metadata(spark, *new_metadata))
        if batch_index == 1:
            for job in flow:
                crash_and_restart(job)
        else:
            flow.catch_up()

        expected_df = enrich(raw_results.read(), raw_metadata.read())
        assert_same_rows(
            lake.derived_enriched.read().select(*ENRICHED_COLUMNS), expected_df
        )
        assert_same_rows(
            lake.derived_summary.read().select(*SUMMARY_COLUMNS), summarize(expected_df)
        )

    assert_same_rows(spark.table(DETAIL_VIEW), expected_df)
    assert values(
        jobs.compute_refresh_lag(lake.job_log.read()), "job_name", "target_lag_sec"
    ) == [
        ("COHORT_SUMMARY_DT", 300),
        ("RESULTS_ENRICHED_DT", 60),
    ]


def test_out_of_order_metadata_does_not_overwrite_newer_version(
    spark, lake, raw_metadata
):
    job = CurrentRuns(raw_metadata, lake.path("silver", "current_runs"))
    raw_metadata.add(
        metadata(
            spark, {"loaded_at": timestamp_at(days=2)}, {"run": "R2"}, {"run": "R3"}
        )
    )
    crash_and_restart(job)
    late_row = {
        "status": "RUNNING",
        "model_version": "v1",
        "loaded_at": timestamp_at(days=1),
    }
    raw_metadata.add(metadata(spark, late_row, late_row | {"run": "R2"}))
    job.catch_up()

    assert values(job.table.read(), "run", "status", "model_version", "versions") == [
        ("R1", "COMPLETED", None, 2),
        ("R2", "RUNNING", "v1", 2),
        ("R3", "COMPLETED", None, 1),
    ]


def test_each_quota_threshold_alerts_once_even_if_usage_decreases(
    spark, lake, tmp_path
):
    metering = create_external_raw_table(spark, tmp_path / "metering", METERING_SCHEMA)
    job = QuotaMonitor(metering, lake.path("analytics", "quota"))

    def append_usage(*records):
        rows = [
            ("WAREHOUSE", "ACTUARIAL_INGEST_WH", timestamp, timestamp, credits_used)
            for timestamp, credits_used in records
        ]
        metering.add(create_dataframe(spark, METERING_SCHEMA, rows))

    append_usage((timestamp_at(days=3), 80), (timestamp_at(days=40), None))
    crash_and_restart(job)
    for late_credits in (-40, 10):
        append_usage((timestamp_at(days=1), late_credits))
        job.catch_up()

    checked_columns = (
        "month_start",
        "record_count",
        "credits_left",
        "threshold_percent",
        "quota_action",
    )
    assert values(job.table.read(), *checked_columns) == [
        (date(2026, 1, 1), 3, 50, 50, "NOTIFY"),
        (date(2026, 2, 1), 1, 100, 0, "NONE"),
    ]
    assert values(job.notices(), "threshold_percent", "credits_used") == [
        (50, 80),
        (75, 80),
    ]


def test_run_is_ready_once_declared_and_fully_loaded(
    spark, lake, raw_results, raw_metadata
):
    job = RunReadiness(raw_results, raw_metadata, lake.path("curated", "readiness"))

    def append_results(**load_day_by_point):
        rows = (
            {"point": point, "loaded_at": timestamp_at(days=day)}
            for point, day in load_day_by_point.items()
        )
        raw_results.add(results(spark, *rows))

    def get_readiness():
        return values(
            job.table.read(), "run", "rows_received", "rows_declared", "ready_at"
        )

    append_results(P1=1, P2=1)
    raw_metadata.add(
        metadata(
            spark,
            {"status": "RUNNING", "model_point_count": 1},
            {"model_point_count": 3, "loaded_at": timestamp_at(days=2)},
            {"model_point_count": 2, "loaded_at": timestamp_at(days=3)},
            {"run": "empty", "model_point_count": 0},
        )
    )
    job.catch_up()
    assert get_readiness() == [("R1", 2, 3, None), ("empty", 0, 0, timestamp_at())]

    append_results(P2=4, P3=9)
    crash_and_restart(job)
    assert get_readiness() == [
        ("R1", 3, 3, timestamp_at(days=9)),
        ("empty", 0, 0, timestamp_at()),
    ]

    append_results(P3=5)
    job.catch_up()
    assert get_readiness()[0] == ("R1", 3, 3, timestamp_at(days=5))


def test_running_flow_updates_view_and_records_progress(
    spark, stage, lake, raw_metadata
):
    flow = build_continuous_flow(stage, lake, raw_metadata)
    assert spark.table(SUMMARY_VIEW).isEmpty()

    lake.progress_log.watch(flow)
    with flow.running(interval_sec=0.2):
        for file_count in (1, 2):
            stage.put_results(f"file{file_count}", {"bel": 10})
            flow.wait_until_current()
            lake.progress_log.record(flow)
            assert values(spark.table(SUMMARY_VIEW), "total_bel") == [10 * file_count]

    assert {job.state() for job in flow} == {"SUSPENDED"}
    progress_df = lake.progress_log.read().filter("lag_sec > 0")
    assert values(progress_df, "stream_name", "batch_id", "state") == sorted(
        (job.name, batch_id, "RUNNING") for job in flow for batch_id in (0, 1)
    )

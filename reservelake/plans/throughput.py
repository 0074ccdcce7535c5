"""Benchmark bulk loading against continuous loading through a pipe, using the same staged files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import MB
from reservelake.functions.times import timestamp_ntz_literal, seconds_between, utc_now
from reservelake.loading.feeds import Feed
from reservelake.loading.loader import Loader, OnError
from reservelake.loading.raw_table import LEDGER, RawTable
from reservelake.plans.lake import Lake
from reservelake.reports.capacity import (
    BULK_CREDITS_PER_HOUR,
    CONTINUOUS_CREDITS_PER_FILE,
    CYCLE_BYTES,
)
from reservelake.session import materialize
from reservelake.sources.stage import InventoryStage, Stage
from reservelake.streaming.job import Flow
from reservelake.streaming.pipes import Pipe

BULK = "BULK"
CONTINUOUS = "CONTINUOUS"
TRIGGER_SEC = 0.1
WARM_UP_FILES = 20


def compare_load_modes(
    stage: Stage, feeds: Sequence[Feed], num_batches: int = 3
) -> DataFrame:
    """Benchmark both load modes on scratch tables and return one row per feed and ``load_mode``.

    After a warm-up, the bulk load processes all files at once. A running pipe is then notified of
    the same files in ``num_batches`` batches, each as soon as the previous one has loaded. Both
    modes skip invalid rows, so the workloads match. Latency is measured from a file's arrival to the
    commit that made it visible. Bulk loads are billed per hour and pipes per file; ``cycle_hours``
    is the estimated duration of a reporting cycle at the measured throughput.
    """
    timing_dfs = []
    for feed in feeds:
        partitioned_df = stage.matching(feed.pattern).repartitionByRange(
            num_batches, "file_path"
        )
        files_df = materialize(
            partitioned_df.withColumn("wave", F.spark_partition_id()), "trial-files"
        )
        _benchmark_bulk_load(stage, feed, files_df.limit(WARM_UP_FILES))
        timing_dfs += _benchmark_bulk_load(
            stage, feed, files_df
        ), _benchmark_continuous_load(stage, feed, files_df, num_batches)
    latency = seconds_between(F.col("arrived_at"), F.col("committed_at")).cast("double")
    elapsed = seconds_between(F.min("arrived_at"), F.max("committed_at")).cast("double")
    totals_df = (
        reduce(DataFrame.unionByName, timing_dfs)
        .groupBy("table_name", "load_mode")
        .agg(
            F.count_distinct("commit_no").alias("commits"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            F.sum("row_count").alias("rows_loaded"),
            F.sum("error_count").alias("rows_rejected"),
            elapsed.alias("elapsed_sec"),
            F.avg(latency).alias("mean_latency_sec"),
            F.max(latency).alias("max_latency_sec"),
        )
    )
    elapsed_sec = F.col("elapsed_sec")
    total_bytes = F.col("total_bytes")
    bulk_credits = elapsed_sec / 3600 * BULK_CREDITS_PER_HOUR
    continuous_credits = F.col("file_count") * CONTINUOUS_CREDITS_PER_FILE
    return totals_df.withColumns(
        {
            "rows_per_sec": F.col("rows_loaded") / elapsed_sec,
            "mb_per_sec": total_bytes / MB / elapsed_sec,
            "credits": F.when(F.col("load_mode") == BULK, bulk_credits).otherwise(
                continuous_credits
            ),
            "cycle_hours": F.try_divide(elapsed_sec / 3600 * CYCLE_BYTES, total_bytes),
        }
    )


def _benchmark_bulk_load(stage: Stage, feed: Feed, files_df: DataFrame) -> DataFrame:
    table = Lake.scratch(stage.spark).raw(feed)
    arrived_at = timestamp_ntz_literal(utc_now())
    Loader(stage, feed, table).load(files_df)
    return _get_load_timings(table, BULK).withColumn("arrived_at", arrived_at)


def _benchmark_continuous_load(
    stage: Stage, feed: Feed, files_df: DataFrame, num_batches: int
) -> DataFrame:
    table = Lake.scratch(stage.spark).raw(feed)
    empty_stage = InventoryStage(stage.spark, stage.root, lambda: files_df.limit(0))
    pipe = Pipe(empty_stage, feed, table, OnError.CONTINUE)
    with Flow(pipe).running(TRIGGER_SEC):
        pipe.watcher.release(pipe)
        for batch_id in range(num_batches):
            batch_df = files_df.filter(F.col("wave") == batch_id)
            pipe.announce(
                batch_df.withColumn("last_modified", timestamp_ntz_literal(utc_now()))
            )
            pipe.query.processAllAvailable()
    arrivals_df = pipe.arrivals.read().selectExpr(
        "file_path", "last_modified AS arrived_at"
    )
    return _get_load_timings(table, CONTINUOUS).join(arrivals_df, "file_path")


def _get_load_timings(table: RawTable, load_mode: str) -> DataFrame:
    ledger_df = table.history(LEDGER).join(table.commit_times(), "commit_no")
    return ledger_df.withColumn("load_mode", F.lit(load_mode))

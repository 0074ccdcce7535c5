"""Entry points for end-to-end pipelines, from staged files to the published view."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.loading import feeds
from reservelake.loading.damaged_files import IntegrityCheckedFormat
from reservelake.loading.ledger import get_load_results_with_corruption_flag
from reservelake.loading.loader import Loader
from reservelake.operators.enrichment import append_new_results
from reservelake.plans.lake import Lake
from reservelake.publishing.shares import Share
from reservelake.session import run_concurrently
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.stage import Stage
from reservelake.streaming.derived import EnrichedRefresh, SummaryRefresh
from reservelake.streaming.job import Flow
from reservelake.streaming.pipes import Pipe, StageWatcher
from reservelake.streaming.share_refresh import ShareRefresh
from reservelake.streaming.tasks import EnrichmentTasks


def load_raw_tables(
    stage: Stage,
    lake: Lake,
    existing_rows: Mapping[str, DataFrame] | None = None,
    raw_feeds: Sequence[feeds.Feed] = feeds.BULK_FEEDS,
) -> DataFrame:
    """Load results, cash flows and run metadata concurrently, and return row counts per table.

    ``existing_rows`` maps table names to rows previously loaded by another system.
    """

    def load_feed(feed: feeds.Feed) -> DataFrame:
        table = lake.raw(feed, earlier_rows=(existing_rows or {}).get(feed.table_name))
        rows_before = table.read()
        entries = Loader(stage, feed, table).load()
        return entries.select(
            F.lit(feed.table_name).alias("table_name"),
            rows_before.select(F.count("*")).scalar().alias("rows_before"),
            F.zeroifnull(F.sum("row_count")).alias("rows_loaded"),
            F.zeroifnull(F.sum("error_count")).alias("rows_rejected"),
            table.read().select(F.count("*")).scalar().alias("row_count"),
        )

    counts = run_concurrently(
        stage.spark, *(partial(load_feed, feed) for feed in raw_feeds)
    )
    return reduce(DataFrame.unionByName, counts)


def load_results_with_integrity_check(stage: Stage, lake: Lake) -> DataFrame:
    """Load Parquet and gzip result files after a faulty transfer, and return each file's status.

    Every file is first read in full, across all columns. No rows are loaded from a corrupt file.
    """
    entries = [
        Loader(
            stage,
            replace(feed, file_format=IntegrityCheckedFormat(feed.file_format)),
            lake.raw(feed),
        ).load()
        for feed in (feeds.RESULTS, feeds.LEGACY_RESULTS)
    ]
    return get_load_results_with_corruption_flag(reduce(DataFrame.union, entries))


def refresh_pipe(
    stage: Stage, lake: Lake, pipe_name: str, existing_ledger: DataFrame | None = None
) -> DataFrame:
    """Load a pipe's missed, failed or replaced files and return their ledger entries."""
    feed = feeds.PIPES[pipe_name]
    return Pipe(stage, feed, lake.raw(feed, earlier_ledger=existing_ledger)).refresh()


def load_and_publish(
    stage: Stage, lake: Lake, metadata: DataFrame | None = None
) -> DataFrame:
    """Load new files, enrich and summarize them, and return the client's summary view.

    If ``metadata`` is given, only results are loaded; otherwise all three feeds are. Each layer
    tracks its upstream offset, so rerunning recovers from a failure at any step.
    """
    lake.create_layers()
    results = lake.raw(feeds.RESULTS)
    if metadata is None:
        load_raw_tables(stage, lake)
        metadata = lake.raw(feeds.RUN_METADATA).read()
    else:
        Loader(stage, feeds.RESULTS, results).load()
    append_new_results(results, metadata, lake.enriched)
    lake.summary.follow(lake.enriched)
    return lake.publish_summary()


def build_derived_tables_flow(
    results: AppendOnlySource,
    metadata: AppendOnlySource,
    lake: Lake,
    *,
    with_totals: bool = False,
) -> Flow:
    """Build a flow that refreshes the derived enriched table and its downstream summary."""
    silver = lake.derived_enriched
    return Flow(
        EnrichedRefresh(
            results, metadata, lake.job_log, silver, with_totals=with_totals
        ),
        SummaryRefresh(silver, lake.job_log, lake.derived_summary),
    )


def build_shared_tables_flow(
    results: AppendOnlySource,
    metadata: AppendOnlySource,
    entitlements: AppendOnlySource,
    lake: Lake,
    share: Share,
) -> Flow:
    """Build a flow that refreshes the derived tables, then a ``share`` of the enriched table.

    New rows are aggregated once, and the totals are reused by both the summary and the share.
    """
    refreshes = build_derived_tables_flow(results, metadata, lake, with_totals=True)
    return Flow(*refreshes, ShareRefresh(share, entitlements, lake.job_log))


def build_continuous_flow(
    stage: Stage,
    lake: Lake,
    metadata: AppendOnlySource | None = None,
    *,
    derived: bool = True,
    skip_unfinished: bool = False,
) -> Flow:
    """Build the streaming flow from the stage to the summary, and publish the summary view.

    Pipes feed the derived tables, or the task chain if ``derived`` is false. If a ``metadata``
    table is given, only results are ingested; otherwise all three feeds are.
    """
    lake.create_layers()
    lake.publish_summary(derived=derived)
    pipe_feeds = feeds.PIPE_FEEDS if metadata is None else [feeds.RESULTS]
    options = {"watcher": StageWatcher(stage), "skip_unfinished": skip_unfinished}
    pipes = [Pipe(stage, feed, lake.raw(feed), **options) for feed in pipe_feeds]
    inputs = lake.raw(feeds.RESULTS), metadata or lake.raw(feeds.RUN_METADATA)
    if derived:
        return Flow(*pipes, *build_derived_tables_flow(*inputs, lake))
    return Flow(
        *pipes, EnrichmentTasks(*inputs, lake.job_log, lake.enriched, lake.summary)
    )

"""Load, refine, check and publish actuarial model results."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reservelake import schemas
from reservelake.functions.times import utc_now
from reservelake.layout import clustering, compaction, rechunking
from reservelake.loading import feeds, planning, rejects
from reservelake.loading.loader import Loader, OnError
from reservelake.operators import enrichment
from reservelake.plans import flows, sample_data
from reservelake.plans.lake import Lake
from reservelake.plans.layer_catalog import LayerCatalog
from reservelake.publishing.shares import AMOUNT_COLUMN_BY_VIEW, Share
from reservelake.queries.catalog import QUERIES
from reservelake.reports import loads, storage
from reservelake.session import build_session
from reservelake.sources.datasets import Dataset
from reservelake.sources.stage import Stage
from reservelake.streaming.job import Flow
from reservelake.streaming.share_refresh import ShareRefresh

FEEDS = {
    "results": feeds.RESULTS,
    "cashflows": feeds.CASHFLOWS,
    "metadata": feeds.RUN_METADATA,
    "metadata-by-header": feeds.RUN_METADATA_TOLERANT,
    "legacy-results": feeds.LEGACY_RESULTS,
    "config": feeds.RUN_CONFIG,
}
PATH_OPTIONS = {
    "stage": "the folder into which the compute farm drops its files",
    "lake": "the folder that holds the tables",
    "target": "the folder to write to",
    "entitlements": "a Parquet table of grants",
}
MAX_DISPLAY_ROWS = 40
PROGRESS_INTERVAL_SEC = 60


def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fill a stage with sample files."""
    sample = sample_data.Sample(
        args.model_points, args.runs, args.scenarios, args.projected_points
    )
    return sample_data.write_sample_files(Stage(spark, args.stage), sample, utc_now())


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the staged files per folder and target table."""
    return planning.summarize_stage_inventory(Stage(spark, args.stage).files())


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the records that a load would reject, and load nothing."""
    return rejects.validate_staged_files(Stage(spark, args.stage), FEEDS[args.feed])


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the pending files of one feed."""
    feed = FEEDS[args.feed]
    stage = Stage(spark, args.stage)
    table = Lake(spark, args.lake).raw(feed)
    options = {
        "load_per_folder": args.per_folder,
        "skip_unfinished": args.skip_unfinished,
    }
    loader = Loader(stage, feed, table, args.on_error, **options)
    return loader.load(force=args.force, size_limit=args.size_limit)


def errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rejected records of a past load."""
    return rejects.get_rejects_for_load(
        Lake(spark, args.lake).raw(FEEDS[args.feed]), args.load_id
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all new files, enrich and summarize them, and show the client's summary."""
    return flows.load_and_publish(Stage(spark, args.stage), Lake(spark, args.lake))


def heal(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the task-built tables up to date with metadata that came after its results."""
    lake = Lake(spark, args.lake)
    added = enrichment.backfill_late_metadata(
        lake.enriched, lake.raw(feeds.RUN_METADATA).read()
    )
    lake.summary.follow(lake.enriched)
    return added.groupBy("run_id", "was_unmatched").count()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the raw, silver and curated tables current until stopped."""
    lake = Lake(spark, args.lake)
    options = {"derived": not args.tasks, "skip_unfinished": args.skip_unfinished}
    flow = flows.build_continuous_flow(Stage(spark, args.stage), lake, **options)
    if args.share:
        grants, target = args.share
        shared = Share(
            lake.refined(not args.tasks)[0], target, views=list(AMOUNT_COLUMN_BY_VIEW)
        )
        entitlements = Dataset(spark, grants, schemas.ENTITLEMENTS)
        flow = Flow(*flow, ShareRefresh(shared, entitlements, lake.job_log))
    lake.progress_log.watch(flow)
    try:
        if args.once:
            flow.catch_up()
        else:
            with flow.running():
                while not spark.streams.awaitAnyTermination(PROGRESS_INTERVAL_SEC):
                    lake.progress_log.record(flow)
    finally:
        lake.progress_log.record(flow)
    return lake.progress_log.read()


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Have a pipe load the files that it missed, failed on or that were replaced."""
    return flows.refresh_pipe(
        Stage(spark, args.stage), Lake(spark, args.lake), args.pipe
    )


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what is waiting for each pipe and what it loaded last."""
    return loads.summarize_pipe_status(
        Stage(spark, args.stage).files(), Lake(spark, args.lake).ledger()
    )


def share(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring each consumer's folder of summary, detail and run comparison up to date."""
    enriched, _ = Lake(spark, args.lake).refined(args.derived)
    entitlements = Dataset(spark, args.entitlements, schemas.ENTITLEMENTS).read()
    return Share(enriched, args.target, views=list(AMOUNT_COLUMN_BY_VIEW)).refresh(
        entitlements
    )


def cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of a raw table that is sorted for reading, and show its files' key ranges."""
    feed = FEEDS[args.feed]
    keys = clustering.SORT_KEYS[feed.table_name]
    table = clustering.cluster_table(
        Lake(spark, args.lake).raw(feed).read(), args.target, keys
    )
    return storage.compute_clustering_depth(table.read(), keys)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge small staged Parquet files into files of 100 to 250 MB."""
    return compaction.compact(Stage(spark, args.stage), FEEDS[args.feed], args.target)


def rechunk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut the legacy CSV result files into compressed pieces that load in parallel."""
    stage = Stage(spark, args.stage)
    target = Stage(spark, args.target)
    return rechunking.rechunk_files(
        stage, feeds.LEGACY_RESULTS.pattern, target, args.lines
    )


def catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put a documented snapshot of all four layers into Spark's catalog, and verify it."""
    lake = Lake(spark, args.lake)
    layers = LayerCatalog(lake, args.prefix)
    raw_tables = {feed.table_name: lake.raw(feed) for feed in feeds.BULK_FEEDS}
    layers.build(
        {name: table.read().drop("file_path") for name, table in raw_tables.items()}
    )
    return layers.verify()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the databases raw, silver, curated and analytics."""
    Lake(spark, args.lake).register(derived=args.derived)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    return QUERIES[args.name](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    """The parser of all commands. The chosen one ends up in ``job``."""
    parser = ArgumentParser(prog="reservelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable, *places: str, feed_names: Sequence[str] = ()
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if feed_names:
            command.add_argument("feed", choices=feed_names, help="the kind of files")
        for place in places:
            command.add_argument(place, help=PATH_OPTIONS[place])
        return command

    command = add(generate, "stage")
    command.add_argument("--model-points", type=int, default=100)
    command.add_argument("--runs", type=int, default=3)
    command.add_argument("--scenarios", type=int, default=3)
    command.add_argument("--projected-points", type=int, help="by default a tenth")

    add(inventory, "stage")
    add(validate, "stage", feed_names=[*FEEDS])

    unfinished = {
        "action": "store_true",
        "help": "skip paths with a part that starts with _ or .",
    }
    command = add(load, "stage", "lake", feed_names=[*FEEDS])
    command.add_argument("--skip-unfinished", **unfinished)
    command.add_argument(
        "--on-error", type=OnError, choices=OnError, default=OnError.CONTINUE
    )
    command.add_argument(
        "--per-folder", action="store_true", help="each folder is its own load"
    )
    command.add_argument("--force", action="store_true", help="load known files again")
    command.add_argument(
        "--size-limit", type=int, default=0, help="stop after so many bytes"
    )

    command = add(errors, "lake", feed_names=[*FEEDS])
    command.add_argument("--load-id", type=int, help="by default the last load")

    add(run, "stage", "lake")
    add(heal, "lake")

    command = add(stream, "stage", "lake")
    command.add_argument("--once", action="store_true", help="stop after catching up")
    command.add_argument(
        "--tasks", action="store_true", help="use tasks, not derived tables"
    )
    command.add_argument("--skip-unfinished", **unfinished)
    command.add_argument(
        "--share",
        nargs=2,
        metavar=("ENTITLEMENTS", "TARGET"),
        help="also keep a share current",
    )

    add(refresh, "stage", "lake").add_argument("pipe", choices=feeds.PIPES)
    add(status, "stage", "lake")

    use_derived = {
        "action": "store_true",
        "help": "use the derived tables that `stream` keeps",
    }
    add(share, "lake", "entitlements", "target").add_argument(
        "--derived", **use_derived
    )
    add(cluster, "lake", "target", feed_names=["results", "cashflows"])
    add(compact, "stage", "target", feed_names=["results", "cashflows"])
    command = add(rechunk, "stage", "target")
    command.add_argument(
        "--lines", type=int, default=rechunking.LINES_PER_CHUNK, help="per piece"
    )

    add(catalog, "lake").add_argument(
        "--prefix", default="snapshot_", help="of the schemas' names"
    )

    command = add(sql, "lake")
    command.add_argument("statement")
    command.add_argument("--derived", **use_derived)

    command = add(query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or store its result."""
    args = build_parser().parse_args(arguments)
    result = args.job(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)

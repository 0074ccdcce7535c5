"""Spark session defaults and shared scratch storage for intermediate tables."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reservelake.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads write accepted and rejected rows together; concurrent file writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_root: ContextVar[str | None] = ContextVar("scratch_root", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, none of which affect results."""
    builder = SparkSession.builder.appName("reservelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``, accessible to all executors."""
    root = _scratch_root.get() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="reservelake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def materialize(frame: DataFrame, purpose: str, **write_options: object) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back.

    The result is computed once, survives executor loss, and gives the optimizer size statistics.
    """
    spark = frame.sparkSession
    path = make_scratch_path(spark, purpose)
    frame.write.options(**write_options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_area(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Redirect scratch paths to a temporary directory that is deleted on exit.

    Yields a ``materialize`` function for results that must outlive the context.
    """
    materialize_outer = partial(copy_context().run, materialize)
    parent_dir = make_scratch_path(spark, "scratch").rpartition("/")[0]
    with FileSystem(spark, parent_dir).scratch_folder(parent_dir) as scratch_dir:
        token = _scratch_root.set(scratch_dir)
        try:
            yield materialize_outer
        finally:
            _scratch_root.reset(token)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, from file sizes and ignoring filters."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a config value such as ``128MB`` into bytes; a negative value means disabled."""
    value = spark.conf.get(key)
    if value.startswith("-"):
        return -1
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(value)


@contextmanager
def half_size_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the advisory size that AQE uses to coalesce shuffle partitions.

    Spark sizes partitions by compressed bytes, so highly compressible data can overload a task.
    """
    original_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None)
    spark.conf.set(
        ADVISORY_PARTITION_SIZE_KEY,
        max(get_conf_bytes(spark, ADVISORY_PARTITION_SIZE_KEY) // 2, 1),
    )
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(ADVISORY_PARTITION_SIZE_KEY)
        else:
            spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, original_size)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism so each task lists many paths, unless already configured."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, max(8, spark.sparkContext.defaultParallelism)
        )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so they share the cluster, and return their results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

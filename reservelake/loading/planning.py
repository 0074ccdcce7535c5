"""Select files to load from a stage listing and the load ledger, without opening them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.functions.paths import path_matches, top_folder
from reservelake.loading.feeds import BULK_FEEDS, LEGACY_RESULTS, Feed
from reservelake.loading.ledger import WAS_LOADED
from reservelake.operators.ordered import assign_range_bucket, with_running_totals
from reservelake.session import materialize

FILE_VERSION_KEY = ["file_path", "table_name", "checksum"]


def resolve_target_table(feeds: Sequence[Feed]) -> Column:
    """Return the target table of the first feed matching the file path, or null if none match."""
    return F.coalesce(
        *(F.when(path_matches(feed.pattern), feed.table_name) for feed in feeds)
    )


def get_loadable_files(
    listing: DataFrame, feeds: Sequence[Feed] = BULK_FEEDS
) -> DataFrame:
    """Return the files that match any of ``feeds``, with their target table in ``table_name``."""
    return listing.withColumn("table_name", resolve_target_table(feeds)).dropna(
        subset="table_name"
    )


def summarize_stage_inventory(listing: DataFrame) -> DataFrame:
    """Aggregate counts and sizes by top-level folder and target table (``NONE`` if unmatched)."""
    table_name = F.coalesce(
        resolve_target_table((*BULK_FEEDS, LEGACY_RESULTS)), F.lit("NONE")
    )
    return listing.groupBy(
        top_folder().alias("folder"), table_name.alias("table_name")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("size_bytes").alias("smallest_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.max("last_modified").alias("newest_modified"),
    )


def exclude_files_in_ledger(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Anti-join the output of ``get_loadable_files`` with ledger ``entries`` on file version."""
    return files.join(
        entries.select(*FILE_VERSION_KEY).distinct(), FILE_VERSION_KEY, "left_anti"
    )


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files whose current version has not been fully or partially loaded into its table."""
    return exclude_files_in_ledger(
        get_loadable_files(listing), ledger.filter(WAS_LOADED)
    )


def explain_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return pending files with their prior ``attempts`` and a reason: NEW, RETRY or CHANGED."""
    history = ledger.groupBy("file_path", "table_name").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.expr(WAS_LOADED)).alias("was_loaded"),
    )
    reason = F.when(F.isnull("attempts"), "NEW").when(F.col("was_loaded"), "CHANGED")
    return (
        pending_files(listing, ledger)
        .join(history, ["file_path", "table_name"], "left")
        .select(
            "file_path",
            "table_name",
            "size_bytes",
            reason.otherwise("RETRY").alias("reason"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
        )
    )


def flag_files_within_limit(files: DataFrame, size_limit: int) -> DataFrame:
    """Flag files, per table and in path order, until their total size reaches ``size_limit`` bytes.

    The file that reaches the limit is still ``selected``, so a load always makes progress. A limit
    of 0 selects all files.
    """
    files = materialize(files, "pending-files")
    files_with_totals = with_running_totals(
        files,
        ["table_name"],
        "file_path",
        assign_range_bucket(files, "file_path"),
        {"bytes_so_far": F.col("size_bytes")},
    )
    bytes_before = F.col("bytes_so_far") - F.col("size_bytes")
    is_selected = bytes_before < size_limit if size_limit else F.lit(True)
    return files_with_totals.select(
        *files.columns,
        bytes_before.alias("bytes_before"),
        is_selected.alias("selected")
    )


def get_feed_files(listing: DataFrame, feed: Feed) -> DataFrame:
    """Return the files in ``listing`` that match ``feed``."""
    return get_loadable_files(listing, [feed])

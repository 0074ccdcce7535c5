"""Force-reload files already in the load ledger and report the resulting duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.loading.ledger import WAS_LOADED
from reservelake.loading.loader import Loader
from reservelake.operators.joins import join_lookup
from reservelake.session import materialize


def reload_known_files(loader: Loader, keys: Sequence[str]) -> DataFrame:
    """Force a load of the staged files that have any ledger entry, and return the added rows.

    Two columns measure the duplication: ``loaded_before`` flags rows whose file was loaded
    previously, and ``copies_before`` counts the existing rows with the same ``keys``.
    """
    table = loader.table
    existing_rows = table.read()
    previous_commit = table.last_commit()
    entries = table.ledger().filter(F.col("table_name") == loader.feed.table_name)
    known_files = entries.groupBy("file_path").agg(
        F.bool_or(F.expr(WAS_LOADED)).alias("loaded_before")
    )
    known_files = materialize(known_files, "known-files")
    loader.load(
        loader.stage.files().join(known_files, "file_path", "left_semi"), force=True
    )

    new_rows = table.committed_after(previous_commit).drop("loaded_at")
    key_counts = existing_rows.groupBy(*keys).agg(F.count("*").alias("copies_before"))
    key_counts = materialize(
        key_counts.join(new_rows.select(*keys).distinct(), list(keys)), "earlier-copies"
    )
    reloaded_rows = join_lookup(
        new_rows, known_files, ["file_path"], "inner", spread_by=new_rows.columns
    )
    with_counts = join_lookup(
        reloaded_rows, key_counts, keys, "left", spread_by=new_rows.columns
    )
    output_cols = (
        "file_path",
        *loader.feed.schema.names,
        "loaded_before",
        "copies_before",
    )
    return with_counts.fillna(0, subset="copies_before").select(*output_cols)

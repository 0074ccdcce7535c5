"""Per-run totals stored with a silver commit, so downstream consumers need not each scan it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reservelake.operators.enrichment import IS_ADDITION, EnrichedTable
from reservelake.operators.summary import summarize, build_summary_schema
from reservelake.schemas import COHORT_KEY, FLAG, TEXT, columns
from reservelake.sources.filesystem import escape_glob
from reservelake.sources.tables import ROWS, Draft

RUN_TOTALS = "run_totals"
TOTALS_KEY = (*COHORT_KEY, "run_id", "is_primary")


def build_totals_schema(silver: EnrichedTable) -> StructType:
    """Return the schema of a summary of ``silver`` grouped by ``TOTALS_KEY``."""
    return columns(build_summary_schema(silver.rounded), run_id=TEXT, is_primary=FLAG)


def write_run_totals(silver: EnrichedTable, draft: Draft) -> None:
    """Aggregate the net-new rows in ``draft`` and write the totals as part of the same commit."""
    totals = summarize(draft.read().filter(IS_ADDITION), TOTALS_KEY)
    totals.to(build_totals_schema(silver)).write.parquet(draft.folder(RUN_TOTALS))


def get_incremental_totals(
    silver: EnrichedTable, commits: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Return partial aggregates of what ``commits`` added to ``silver``, to combine by ``keys``.

    ``keys`` must be a subset of ``TOTALS_KEY``. Only commits without stored totals are scanned.
    """
    paths = {commit: silver.folder(commit, RUN_TOTALS) for commit in commits}
    existing_paths = {
        commit: path
        for commit, path in paths.items()
        if silver.file_system.exists(path)
    }
    commits_to_scan = [commit for commit in commits if commit not in existing_paths]
    totals = summarize(silver.history(ROWS, commits_to_scan).filter(IS_ADDITION), keys)
    if not existing_paths:
        return totals
    reader = silver.spark.read.schema(build_totals_schema(silver))
    return totals.union(
        reader.parquet(*map(escape_glob, existing_paths.values())).select(
            totals.columns
        )
    )

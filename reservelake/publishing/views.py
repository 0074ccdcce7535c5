"""Named views that expose only business columns and stay in sync with their source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reservelake.functions.sql_text import identifier
from reservelake.schemas import RESULTS_SCHEMA
from reservelake.sources.tables import SnapshotTable, Table

SUMMARY_VIEW = "VW_COHORT_SUMMARY"
DETAIL_VIEW = "VW_RESULTS_DETAIL"
COMPARISON_VIEW = "VW_RUN_COMPARISON"
DETAIL_COLUMNS = (*RESULTS_SCHEMA.names, "net_liability", "csm_ratio")
# Views on a snapshot table are recreated after this many commits to exclude old versions.
VERSIONS_PER_VIEW = 16

_published_tables: dict[str, Table] = {}


def publish_view(
    table: Table, column_names: Sequence[str], name: str, database: str | None = None
) -> DataFrame:
    """Create a view of ``column_names`` that reflects later commits and return it as a DataFrame.

    The view is persisted in ``database`` if given; otherwise it is a session-scoped temporary view.
    """
    view_name = ".".join(identifier(part) for part in (database, name) if part)
    view_type = "VIEW" if database else "TEMPORARY VIEW"

    def create_or_replace_view() -> None:
        table.spark.sql(
            f"CREATE OR REPLACE {view_type} {view_name} AS {table.select_sql(column_names)}"
        )

    def refresh_view_if_due(commit: int) -> None:
        if (
            commit % VERSIONS_PER_VIEW == VERSIONS_PER_VIEW - 1
            and _published_tables[view_name] is table
        ):
            create_or_replace_view()

    create_or_replace_view()
    _published_tables[view_name] = table
    if isinstance(table, SnapshotTable):
        table.on_commit[view_name] = refresh_view_if_due
    return table.spark.table(view_name)

"""Storage layout and table access for the four lake layers."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from reservelake.functions.sql_text import identifier, string_literal
from reservelake.loading.feeds import BULK_FEEDS, Feed
from reservelake.loading.raw_table import RawTable
from reservelake.operators.enrichment import EnrichedTable
from reservelake.operators.summary import SUMMARY_COLUMNS, SummaryTable
from reservelake.publishing.views import (
    DETAIL_COLUMNS,
    DETAIL_VIEW,
    SUMMARY_VIEW,
    publish_view,
)
from reservelake.session import make_scratch_path
from reservelake.sources.filesystem import FileSystem
from reservelake.streaming.derived import DerivedEnrichedTable
from reservelake.streaming.job_log import JobLog
from reservelake.streaming.progress import ProgressLog

LAYERS = {
    "raw": "Rows as they were loaded from the stage",
    "silver": "Results joined to their runs, with derived measures",
    "curated": "Totals and comparisons for reporting",
    "analytics": "The views that clients read",
}


class Lake:
    """The tables under ``root``, each created with its schema on first access.

    ``rounded`` controls whether ``enriched`` and ``summary`` store the CSM ratio to 4 decimal
    places or as a double; the derived tables always store a double.
    """

    def __init__(self, spark: SparkSession, root: str, *, rounded: bool = False):
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root).rstrip("/")
        self.rounded = rounded

    @classmethod
    def scratch(cls, spark: SparkSession, *, rounded: bool = False) -> "Lake":
        """Create an empty lake in the session's scratch directory."""
        return cls(spark, make_scratch_path(spark, "lake"), rounded=rounded)

    def create_layers(self) -> None:
        """Create the directories for all four layers if they do not exist."""
        file_system = FileSystem(self.spark, self.root)
        for layer in LAYERS:
            file_system.make_folder(f"{self.root}/{layer}")

    def path(self, layer: str, table_name: str) -> str:
        """Return the storage path of ``table_name`` in ``layer``."""
        return f"{self.root}/{layer}/{table_name.lower()}"

    def raw(self, feed: Feed, **existing_data: DataFrame) -> RawTable:
        """Return the raw table for ``feed``; see ``RawTable`` for how ``existing_data`` is used."""
        return RawTable(
            self.spark, self.path("raw", feed.table_name), feed.schema, **existing_data
        )

    def ledger(self) -> DataFrame:
        """Return the union of the load ledgers for results, cash flows and run metadata."""
        return reduce(DataFrame.union, (self.raw(feed).ledger() for feed in BULK_FEEDS))

    @cached_property
    def enriched(self) -> EnrichedTable:
        """The silver table that a batch job or the enrichment task appends to."""
        path = self.path("silver", "results_enriched")
        return EnrichedTable(self.spark, path, rounded=self.rounded)

    @cached_property
    def summary(self) -> SummaryTable:
        """The cohort summary over ``enriched``."""
        path = self.path("curated", "cohort_summary")
        return SummaryTable(self.spark, path, rounded=self.rounded)

    @cached_property
    def derived_enriched(self) -> DerivedEnrichedTable:
        """The silver table that is refreshed incrementally from both results and metadata."""
        return DerivedEnrichedTable(
            self.spark, self.path("silver", "results_enriched_dt")
        )

    @cached_property
    def derived_summary(self) -> SummaryTable:
        """The cohort summary over ``derived_enriched``."""
        return SummaryTable(
            self.spark, self.path("curated", "cohort_summary_dt"), rounded=False
        )

    @cached_property
    def job_log(self) -> JobLog:
        """The execution history of this lake's tasks and refreshes."""
        return JobLog(self.spark, self.path("logs", "job_history"))

    @cached_property
    def progress_log(self) -> ProgressLog:
        """The micro-batch progress log for this lake's streams."""
        return ProgressLog(self.spark, self.path("logs", "stream_progress"))

    def refined(self, derived: bool) -> tuple[EnrichedTable, SummaryTable]:
        """Return the standard or derived silver table and its summary table."""
        if derived:
            return self.derived_enriched, self.derived_summary
        return self.enriched, self.summary

    def publish_summary(
        self, *, derived: bool = False, database: str | None = None
    ) -> DataFrame:
        """Publish the client's summary view over the standard or derived summary."""
        table = self.derived_summary if derived else self.summary
        return publish_view(table, SUMMARY_COLUMNS, SUMMARY_VIEW, database)

    def publish_detail(
        self, *, derived: bool = False, database: str | None = None
    ) -> DataFrame:
        """Publish the client's detail view over the standard or derived enriched table."""
        table = self.derived_enriched if derived else self.enriched
        return publish_view(table, DETAIL_COLUMNS, DETAIL_VIEW, database)

    def create_schemas(self, prefix: str = "") -> None:
        """Create a schema for each layer in the Spark catalog if it does not exist."""
        for layer, comment in LAYERS.items():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {identifier(prefix + layer)} "
                f"COMMENT {string_literal(comment)} "
                f"LOCATION {string_literal(f'{self.root}/{layer}')}"
            )

    def register(self, *, derived: bool = False, prefix: str = "") -> None:
        """Register catalog views over the live tables, such as ``silver.results_enriched``."""
        self.create_schemas(prefix)
        for table in (*map(self.raw, BULK_FEEDS), *self.refined(derived)):
            layer, table_name = table.path.split("/")[-2:]
            publish_view(table, table.schema.names, table_name, prefix + layer)
        self.publish_summary(derived=derived, database=f"{prefix}analytics")
        self.publish_detail(derived=derived, database=f"{prefix}analytics")

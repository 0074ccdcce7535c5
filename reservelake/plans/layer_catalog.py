"""Register the four layers as documented schemas, tables and views in the Spark catalog."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.functions.measures import net_liability
from reservelake.functions.sql_text import identifier, string_literal
from reservelake.operators.enrichment import ENRICHED_COLUMNS, enrich
from reservelake.operators.summary import SUMMARY_COLUMNS, summarize
from reservelake.plans.lake import Lake
from reservelake.publishing.views import DETAIL_COLUMNS
from reservelake.reports.movements import compute_run_deltas
from reservelake.schemas import TOTAL, build_commented_schema
from reservelake.session import run_concurrently
from reservelake.sources.tables import SnapshotTable

RAW_RESULTS = "raw.actuarial_results_raw"
RAW_CASHFLOWS = "raw.cashflow_projections_raw"
RAW_METADATA = "raw.run_metadata_raw"
ENRICHED = "silver.results_enriched"
SUMMARY = "curated.cohort_summary"
COMPARISON = "curated.run_comparison"
DETAIL_VIEW = "analytics.vw_results_detail"
SUMMARY_VIEW = "analytics.vw_cohort_summary"
TABLE_COMMENTS = {
    RAW_RESULTS: "Valuations per run, scenario, model point and standard, as they were loaded",
    RAW_CASHFLOWS: "Projected cash flows per run, model point and month, as they were loaded",
    RAW_METADATA: "What the compute farm reported about each run, as it was loaded",
    ENRICHED: "Valuations with their run's metadata, net liability and margin ratio",
    SUMMARY: "Totals per cohort, valuation date and reporting standard",
    COMPARISON: "Changes from each run to the next, per cohort and reporting standard",
    DETAIL_VIEW: "Single valuations as clients see them",
    SUMMARY_VIEW: "Cohort totals as clients see them",
}


class LayerCatalog:
    """A snapshot of all layers for SQL users, in schemas named ``<prefix><layer>``.

    Each build writes a new version of every table and then updates its catalog location, so a
    rebuild neither drops nor duplicates rows. Use ``Lake.register`` to register live tables instead.
    """

    def __init__(self, lake: Lake, prefix: str = ""):
        self.lake = lake
        self.spark = lake.spark
        self.prefix = prefix

    def build(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Write the raw layer from DataFrames keyed by table name, then build the downstream layers."""
        self.lake.create_schemas(self.prefix)
        self._fill({f"raw.{name.lower()}": df for name, df in raw_tables.items()})
        enriched_df = enrich(self.read(RAW_RESULTS), self.read(RAW_METADATA))
        self._fill({ENRICHED: enriched_df.select(*ENRICHED_COLUMNS, "processed_at")})
        summary_df = summarize(self.read(ENRICHED)).select(*SUMMARY_COLUMNS)
        self._fill(
            {
                SUMMARY: summary_df,
                COMPARISON: compute_run_deltas(self.read(RAW_RESULTS)),
            }
        )
        self._create_view(DETAIL_VIEW, ENRICHED, DETAIL_COLUMNS)
        self._create_view(SUMMARY_VIEW, SUMMARY, SUMMARY_COLUMNS)

    def read(self, name: str) -> DataFrame:
        """Read the table or view ``<layer>.<name>``."""
        return self.spark.table(self._qualified(name))

    def verify(self) -> DataFrame:
        """Return each catalog object's type, comment, row count and total net liability."""

        def get_object_stats(name: str) -> DataFrame:
            df = self.read(name)
            catalog_entry = self.spark.catalog.getTable(self._qualified(name))
            return df.select(
                F.lit(name.partition(".")[0]).alias("schema_name"),
                F.lit(catalog_entry.name).alias("object_name"),
                F.lit("VIEW" if catalog_entry.tableType == "VIEW" else "TABLE").alias(
                    "object_type"
                ),
                F.count("*").alias("row_count"),
                _total_net_liability(df.columns)
                .cast(TOTAL)
                .alias("total_net_liability"),
                F.lit(catalog_entry.description).alias("description"),
            )

        return reduce(DataFrame.union, map(get_object_stats, TABLE_COMMENTS))

    def _qualified(self, name: str) -> str:
        layer, _, object_name = name.partition(".")
        return f"{identifier(self.prefix + layer)}.{identifier(object_name)}"

    def _fill(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self._fill_table, *table) for table in tables.items())
        )

    def _fill_table(self, name: str, df: DataFrame) -> None:
        schema = build_commented_schema(df.schema.toNullable())
        snapshot_table = SnapshotTable(
            self.spark, self.lake.path("snapshots", name), schema
        )
        snapshot_table.write(df)
        table_name = self._qualified(name)
        location = snapshot_table.folder(snapshot_table.last_commit())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
            f"COMMENT {string_literal(TABLE_COMMENTS[name])} LOCATION {string_literal(location)}"
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} SET LOCATION {string_literal(location)}"
        )

    def _create_view(
        self, name: str, source_table: str, column_names: Sequence[str]
    ) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(name)} "
            f"COMMENT {string_literal(TABLE_COMMENTS[name])} "
            f"AS SELECT {', '.join(column_names)} FROM {self._qualified(source_table)}"
        )


def _total_net_liability(column_names: Sequence[str]) -> Column:
    for column_name in ("total_net_liability", "net_liability"):
        if column_name in column_names:
            return F.zeroifnull(F.sum(column_name))
    return (
        F.zeroifnull(F.sum(net_liability()))
        if "risk_adjustment" in column_names
        else F.lit(None)
    )

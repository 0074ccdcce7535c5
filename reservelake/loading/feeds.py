"""Feed definitions that map the compute farm's output files to their target tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from reservelake import schemas
from reservelake.loading.conversions import FileFormat
from reservelake.loading.csv_format import TOLERANT_CSV, CsvFormat
from reservelake.loading.json_format import JsonFormat
from reservelake.loading.parquet_format import ParquetFormat


@dataclass(frozen=True)
class Feed:
    """Maps files whose stage-relative path fully matches ``pattern`` to a target table."""

    table_name: str
    schema: StructType
    pattern: str
    file_format: FileFormat

    @property
    def pipe_name(self) -> str:
        """The name of the feed's continuous loader."""
        return self.table_name.removesuffix("_RAW") + "_PIPE"


# The path patterns follow the compute farm's file naming convention.
RESULTS = Feed(
    schemas.RESULTS_RAW,
    schemas.RESULTS_SCHEMA,
    ".*actuarial_results.*[.]parquet",
    ParquetFormat(),
)
CASHFLOWS = Feed(
    schemas.CASHFLOWS_RAW,
    schemas.CASHFLOWS_SCHEMA,
    ".*cashflow_projections.*[.]parquet",
    ParquetFormat(),
)
RUN_METADATA = Feed(
    schemas.RUN_METADATA_RAW,
    schemas.RUN_METADATA_SCHEMA,
    ".*run_metadata.*[.]csv",
    CsvFormat(),
)
LEGACY_RESULTS = Feed(
    schemas.RESULTS_RAW, schemas.RESULTS_SCHEMA, ".*results.*[.]csv[.]gz", TOLERANT_CSV
)
RUN_CONFIG = Feed(
    "RUN_CONFIG_RAW", schemas.RUN_CONFIG_SCHEMA, ".*[.]json", JsonFormat()
)

# Metadata feeds that map columns by header name: strict (used by the pipe) and tolerant.
RUN_METADATA_BY_HEADER = replace(RUN_METADATA, file_format=CsvFormat(by_header=True))
RUN_METADATA_TOLERANT = replace(
    RUN_METADATA, file_format=replace(TOLERANT_CSV, by_header=True)
)

BULK_FEEDS = (RESULTS, CASHFLOWS, RUN_METADATA)
# Load metadata first so that it is available to results loaded in the same catch-up run.
PIPE_FEEDS = (RUN_METADATA_BY_HEADER, RESULTS, CASHFLOWS)
PIPES = {feed.pipe_name: feed for feed in PIPE_FEEDS}

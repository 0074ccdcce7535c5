"""Parse staged files in a single pass, splitting their records into valid rows and rejects."""

from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reservelake.loading.damaged_files import IntegrityCheckedFormat, is_read_failure
from reservelake.loading.feeds import Feed
from reservelake.loading.raw_table import REJECTS, REJECTS_SCHEMA
from reservelake.schemas import COUNT, TEXT, columns
from reservelake.session import make_scratch_path
from reservelake.sources.filesystem import FileSystem, escape_glob
from reservelake.sources.stage import FILES_PER_GROUP, Stage, StagedFile, paginate_files
from reservelake.sources.tables import ROWS
from reservelake.sources.text_files import with_line_numbers

UNNUMBERED = "unnumbered"
RECORD_POSITION_SCHEMA = columns(file_path=TEXT, block=COUNT, serial=COUNT)


def write_rows_and_rejects(
    stage: Stage,
    feed: Feed,
    file_groups: Iterable[Sequence[StagedFile]],
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Parse files, apply ``transform``, and write to the ``ROWS`` and ``REJECTS`` partitions.

    Files are read one group at a time and are only checked for corruption if the read fails.
    For large text files, rejects and possible header lines go to an intermediate partition, and
    their line numbers are computed afterwards from the counts of the written rows.
    """

    def append_records(records: DataFrame) -> None:
        partition = F.when(F.col("is_rejected"), REJECTS).otherwise(ROWS)
        if "serial" in records.columns:
            needs_line_number = F.expr(
                "serial IS NOT NULL AND (is_rejected OR may_be_header)"
            )
            partition = F.when(needs_line_number, UNNUMBERED).otherwise(partition)
            needs_serial = needs_line_number | (F.col("block") > 0)
            records = records.withColumn(
                "serial", F.when(needs_serial, F.col("serial"))
            )
        output_records = records.withColumn("part", partition).drop(
            "is_rejected", "may_be_header"
        )
        output_records.write.mode("append").partitionBy("part").parquet(output_dir)

    for files in filter(None, file_groups):
        try:
            append_records(transform(feed.file_format.read(stage, files, feed.schema)))
        except (Py4JJavaError, PySparkException) as error:
            if not is_read_failure(error):
                raise
            append_records(
                transform(
                    IntegrityCheckedFormat(feed.file_format).read(
                        stage, files, feed.schema
                    )
                )
            )

    spark = stage.spark
    file_system = FileSystem(stage.spark, output_dir)
    for partition in (ROWS, REJECTS):
        file_system.make_folder(f"{output_dir}/part={partition}")
    if file_system.exists(f"{output_dir}/part={UNNUMBERED}"):
        unnumbered_records = spark.read.parquet(
            f"{escape_glob(output_dir)}/part={UNNUMBERED}"
        )
        valid_rows = spark.read.schema(RECORD_POSITION_SCHEMA).parquet(
            f"{escape_glob(output_dir)}/part={ROWS}"
        )
        all_lines = valid_rows.dropna(subset="block").union(
            unnumbered_records.select(*RECORD_POSITION_SCHEMA.names)
        )
        resolved_cols = {
            "row_no": F.col("line_no"),
            "is_rejected": F.isnotnull("faults"),
        }
        numbered_records = with_line_numbers(unnumbered_records, all_lines).filter(
            "line_no > 1"
        )
        append_records(numbered_records.withColumns(resolved_cols).drop("line_no"))


def read_records(
    stage: Stage,
    feed: Feed,
    values: Sequence[str] | None = None,
    files_per_group: int = FILES_PER_GROUP,
) -> DataFrame:
    """Return all valid and rejected records for a feed, converted exactly as in a load.

    Records are materialized in the scratch area, so list only the required columns in ``values``.
    The default is all columns plus ``row_no``. Rejected rows always have a row number; valid rows
    from large CSV files may not.
    """
    values = ["row_no", *feed.schema.names] if values is None else values
    unused_cols = [name for name in feed.schema.names if name not in values]
    row_no = F.when(F.col("is_rejected") | F.lit("row_no" in values), F.col("row_no"))
    scratch_dir = make_scratch_path(stage.spark, "records")
    file_groups = paginate_files(stage.matching(feed.pattern), files_per_group)
    write_rows_and_rejects(
        stage,
        feed,
        file_groups,
        scratch_dir,
        lambda df: df.drop(*unused_cols).withColumn("row_no", row_no),
    )
    schema = columns(StructType([*REJECTS_SCHEMA, *feed.schema]), part=TEXT)
    records = (
        stage.spark.read.schema(schema)
        .parquet(scratch_dir)
        .filter(F.col("part") != UNNUMBERED)
    )
    records = records.drop("loaded_at", "part", *unused_cols)
    return records.withColumn("is_rejected", F.isnotnull("faults"))

"""List and read files in a stage, the landing directory for the compute farm's output."""

import json
import math
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reservelake.functions.arithmetic import KB
from reservelake.functions.paths import path_matches
from reservelake.schemas import STAGE_LISTING_SCHEMA, TEXT, columns
from reservelake.session import (
    configure_listing_parallelism,
    materialize,
    make_scratch_path,
)
from reservelake.sources.arrow_io import creating, resolve_arrow_filesystem
from reservelake.sources.filesystem import FileSystem, escape_glob

FILES_PER_GROUP = 10_000
# Spark assigns about 32 files per task however small they are, and each task writes its own file.
TINY_FILE_BYTES = 512 * KB
TINY_FILES_PER_TASK = 256
_PLAIN_URL = re.compile(r"[A-Za-z0-9/:._=@-]+")
# Spark readers either silently skip these paths or fail on them.
_SPARK_UNREADABLE_PATH = re.compile(
    r"(\A|/)([_.][^/]*\Z|_spark_metadata/)|[.]_COPYING_\Z|:"
)
_EXTENSION = re.compile(r"([.][A-Za-z0-9]+)?\Z")


class StagedFile(NamedTuple):
    """One entry of a stage listing. ``file_path`` is relative to the stage root."""

    file_path: str
    size_bytes: int
    checksum: str


def paginate_files(
    listing: DataFrame, size: int = FILES_PER_GROUP
) -> Iterator[list[StagedFile]]:
    """Yield pages of a listing in path order, since Spark readers take file paths as a list."""

    def take_page(files_df: DataFrame) -> list[StagedFile]:
        return [StagedFile(*row) for row in files_df.orderBy("file_path").take(size)]

    listing = listing.select(*StagedFile._fields)
    page = take_page(listing)
    if len(page) == size:
        # Materialize a long listing sorted, so it is computed once and pages can skip earlier rows.
        listing = materialize(listing.orderBy("file_path"), "listing")
    while len(page) == size:
        yield page
        page = take_page(listing.where(F.col("file_path") > page[-1].file_path))
    if page:
        yield page


def process_file_groups(
    pages: Iterator[list[StagedFile]],
    process_page: Callable[[list[StagedFile]], DataFrame],
) -> DataFrame | None:
    """Process each page from ``paginate_files`` and combine the results; return None if no pages.

    Multiple results are written to disk sequentially, so no query plan covers more than one page.
    """
    first_two = list(islice(pages, 2))
    if len(first_two) < 2:
        return process_page(first_two[0]) if first_two else None
    scratch_dir = None
    for page_df in map(process_page, chain(first_two, pages)):
        scratch_dir = scratch_dir or make_scratch_path(page_df.sparkSession, "pages")
        page_df.write.mode("append").parquet(scratch_dir)
    return page_df.sparkSession.read.option("mergeSchema", True).parquet(scratch_dir)


def files_to_dataframe(
    spark: SparkSession, files: Sequence[StagedFile], **extra_columns: Sequence
) -> DataFrame:
    """Convert a page of staged files to a DataFrame, adding ``extra_columns``."""
    file_columns = {
        name: [getattr(file, name) for file in files] for name in StagedFile._fields
    }
    return spark.createDataFrame(pa.table(file_columns | extra_columns))


class Stage:
    """The staged files under ``root``. Loads read them but never modify or delete them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root).rstrip("/")
        configure_listing_parallelism(spark)

    def files(self) -> DataFrame:
        """Recursively list all files, including empty and hidden ones, without opening them.

        Subtrees are listed by separate tasks, so no single process holds the whole listing.
        """
        root = self.root

        def list_directories(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base = resolve_arrow_filesystem(root)
            for batch in batches:
                for selector_args in batch.to_pylist():
                    entries = file_system.get_file_info(FileSelector(**selector_args))
                    if files := [entry for entry in entries if entry.is_file]:
                        yield pa.record_batch(
                            {
                                "file_path": [
                                    file.path[len(base) + 1 :] for file in files
                                ],
                                "size_bytes": [file.size for file in files],
                                "modified_ms": [
                                    file.mtime_ns // 10**6 for file in files
                                ],
                            }
                        )

        directories_df = self.spark.createDataFrame(
            pa.Table.from_pylist(self._listing_tasks())
        )
        schema = "file_path string, size_bytes bigint, modified_ms bigint"
        return _as_listing(directories_df.mapInArrow(list_directories, schema))

    def matching(self, pattern: str) -> DataFrame:
        """List the files whose entire path matches the regular expression."""
        return self.files().where(path_matches(pattern))

    def read(
        self, reader: DataFrameReader, files: Sequence[StagedFile], *exprs: str
    ) -> DataFrame:
        """Read exactly ``files``, selecting ``file_path`` and the SQL expressions ``exprs``."""
        scans = []
        if unreadable := [
            file for file in files if _SPARK_UNREADABLE_PATH.search(file.file_path)
        ]:
            scans.append(self._read_copies(reader, unreadable, exprs))
            files = [
                file
                for file in files
                if not _SPARK_UNREADABLE_PATH.search(file.file_path)
            ]
        path_expr = "_metadata.file_path"
        if not all(
            _PLAIN_URL.fullmatch(f"{self.root}/{file.file_path}") for file in files
        ):
            # Spark reports the file path as a URL in which "+" is literal, not an encoded space.
            path_expr = f"url_decode(replace({path_expr}, '+', '%2B'))"
        select_exprs = [f"{self._below_root(path_expr)} AS file_path", *exprs]

        def scan(group: Sequence[StagedFile]) -> DataFrame:
            paths = [escape_glob(f"{self.root}/{file.file_path}") for file in group]
            return reader.load(paths).selectExpr(*select_exprs)

        if larger_files := [
            file for file in files if file.size_bytes > TINY_FILE_BYTES
        ]:
            scans.append(scan(larger_files))
        if tiny_files := [file for file in files if file.size_bytes <= TINY_FILE_BYTES]:
            num_tasks = math.ceil(len(tiny_files) / TINY_FILES_PER_TASK)
            num_cores = self.spark.sparkContext.defaultParallelism
            scans.append(scan(tiny_files).coalesce(max(num_tasks, num_cores)))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)

    def inspect_files(
        self,
        files_df: DataFrame,
        inspect: Callable[[str, pa.NativeFile], dict],
        **result_columns: DataType,
    ) -> DataFrame:
        """Add ``result_columns`` by calling ``inspect`` with each file's path and input stream.

        If a file is missing, or ``inspect`` raises ``OSError`` or ``ValueError``, the error is
        recorded in ``problem``. Other failures to open a file fail the task, so Spark retries it.
        """
        root = self.root
        schema = columns(files_df.schema, **result_columns, problem=TEXT)
        arrow_schema = to_arrow_schema(schema)

        def inspect_file(file_system: pa.fs.FileSystem, path: str) -> dict:
            try:
                input_file = file_system.open_input_file(path)
            except FileNotFoundError:
                return {"problem": "The file is gone"}
            with input_file:
                try:
                    return inspect(path, input_file)
                except (OSError, ValueError) as error:
                    return {"problem": str(error)}

        def inspect_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base = resolve_arrow_filesystem(root)
            for batch in batches:
                results = [
                    file | inspect_file(file_system, f"{base}/{file['file_path']}")
                    for file in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

        return files_df.mapInArrow(inspect_partition, schema)

    def _read_copies(
        self, reader: DataFrameReader, files: Sequence[StagedFile], exprs: Sequence[str]
    ) -> DataFrame:
        """Copy the files to numbered scratch paths using Spark tasks, then read the copies."""
        temp_stage = Stage(self.spark, make_scratch_path(self.spark, "renamed-files"))
        target = temp_stage.root
        base = resolve_arrow_filesystem(self.root)[1]
        temp_names = {
            f"{base}/{file.file_path}": f"{index}{_EXTENSION.search(file.file_path)[0]}"
            for index, file in enumerate(files)
        }

        def copy_file(path: str, input_file: pa.NativeFile) -> dict:
            with creating(
                *resolve_arrow_filesystem(target), temp_names[path], compression=None
            ) as stream:
                shutil.copyfileobj(input_file, stream)
            return {}

        copy_results_df = self.inspect_files(
            files_to_dataframe(self.spark, files), copy_file
        )
        for failure in copy_results_df.dropna(subset="problem").collect():
            raise OSError(f"Could not copy {failure.file_path}: {failure.problem}")
        copies = [
            StagedFile(name, f.size_bytes, "")
            for name, f in zip(temp_names.values(), files)
        ]
        paths = F.from_json(
            F.lit(json.dumps([file.file_path for file in files])), "array<string>"
        )
        file_index = F.substring_index("file_path", ".", 1).cast("int")
        return temp_stage.read(reader, copies, *exprs).withColumn(
            "file_path", paths[file_index]
        )

    def _below_root(self, path_expr: str) -> str:
        # This runs for every loaded row, and slicing bytes is cheaper than counting characters.
        return f"string(substr(binary({path_expr}), {len(self.root.encode()) + 2}))"

    def _listing_tasks(self) -> list[dict]:
        """Plan listing tasks, descending only until there is at least one subtree per core."""
        file_system, base = resolve_arrow_filesystem(self.root)
        visited, subtrees = [], [base]
        while 0 < len(subtrees) < self.spark.sparkContext.defaultParallelism:
            visited += subtrees
            subtrees = [
                entry.path
                for directory in subtrees
                for entry in file_system.get_file_info(FileSelector(directory))
                if not entry.is_file
            ]
        return [
            {"base_dir": directory, "recursive": recursive, "allow_not_found": True}
            for directories, recursive in ((visited, False), (subtrees, True))
            for directory in directories
        ]


class InventoryStage(Stage):
    """A stage that gets its files from an inventory, such as an object store's, without listing."""

    def __init__(
        self, spark: SparkSession, root: str, inventory: Callable[[], DataFrame]
    ):
        super().__init__(spark, root)
        self._inventory = inventory

    def files(self) -> DataFrame:
        return self._inventory().select(*STAGE_LISTING_SCHEMA.names)


def _as_listing(files_df: DataFrame) -> DataFrame:
    # Size and modification time are a proxy for a content hash: replacing a file changes them.
    return files_df.selectExpr(
        "file_path",
        "size_bytes",
        "concat_ws('-', size_bytes, modified_ms) AS checksum",
        "TIMESTAMP_NTZ '1970-01-01' + modified_ms * INTERVAL 1 MILLISECOND AS last_modified",
    )

"""Parquet tables with atomic commits, so jobs can restart without losing or duplicating rows.

A table is a regular partitioned directory, ``<table>/commit_no=<n>/part=<name>/``. Spark writes
each commit to a hidden draft directory, which is then renamed into place, so its rows and side
outputs, such as rejects and ledger entries, become visible atomically. As with streaming
checkpoints, this requires a file system with atomic renames and one writer per table at a time.
"""

import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reservelake.functions.sql_text import identifier, string_literal
from reservelake.functions.times import utc_now
from reservelake.operators.joins import join_lookup
from reservelake.sources.filesystem import FileSystem, escape_glob

ROWS = "rows"
SUPERSEDED = "superseded"
# The initial commit, which holds the schemas and no rows. Reads pass it as a second path because,
# given a single glob, Spark logs a failed lookup of the streaming sink's metadata log.
CREATION = -1
_AFTER_CREATION = "[0-9]*"


@dataclass(frozen=True)
class Draft:
    """An in-progress commit that is not yet visible to readers."""

    table: "Table"
    path: str

    def folder(self, part: str = ROWS) -> str:
        """Return the output directory for ``part``."""
        return f"{self.path}/part={part}"

    def write(self, df: DataFrame, part: str = ROWS) -> None:
        """Write ``df`` using the schema that the table declares for ``part``."""
        df.to(self.table.parts[part].toNullable()).write.parquet(self.folder(part))

    def read(self, part: str = ROWS) -> DataFrame:
        """Read ``part`` back. The DataFrame is only valid until the draft is committed."""
        reader = self.table.spark.read.schema(self.table.parts[part])
        return reader.parquet(escape_glob(self.folder(part)))

    def hold(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame of any schema in a ``workspace`` and read it back."""
        df.write.parquet(self.folder(name))
        return self.table.spark.read.schema(df.schema).parquet(
            escape_glob(self.folder(name))
        )

    @contextmanager
    def workspace(self) -> Iterator["Draft"]:
        """Yield a temporary draft for intermediate results, which is never committed."""
        with self.table.file_system.scratch_folder(self.path) as temp_dir:
            yield Draft(self.table, temp_dir)


class Table:
    """An append-only table containing the rows of all its commits. Created if it doesn't exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        **side_schemas: StructType,
    ):
        self.spark = spark
        self.file_system = FileSystem(spark, path)
        self.path = self.file_system.qualified(path)
        self.schema = schema
        self.parts = {ROWS: schema, **side_schemas}
        self.on_commit: dict[str, Callable[[int], None]] = {}
        commits = self.file_system.names(f"{escape_glob(self.path)}/commit_no=*")
        self._known_commit = max(
            (int(name.split("=")[1]) for name in commits), default=CREATION
        )
        # Include a schema hash, so a job with a different schema can't write to the table.
        create_step = f"create-{zlib.crc32(schema.simpleString().encode()):08x}"
        if not commits:
            with self._drafting(CREATION, create_step) as draft:
                for part, part_schema in self.parts.items():
                    schema_file = f"{draft.folder(part)}/schema.parquet"
                    self.file_system.write_file(
                        schema_file, _empty_parquet_file(part_schema)
                    )
        elif not self.file_system.names(
            self._glob(_marker_file_name(create_step), CREATION)
        ):
            raise ValueError(f"{self.path} was not created as {schema.simpleString()}.")

    @property
    def data_glob(self) -> str:
        """Glob matching the data files of current and future commits, for streaming reads."""
        return self._glob(f"part={ROWS}", _AFTER_CREATION)

    def last_commit(self) -> int:
        """Return the latest commit number, or ``CREATION`` if the table was never written to."""
        latest = self._known_commit
        while self.file_system.exists(f"{self.path}/commit_no={latest + 1}"):
            latest += 1
        self._known_commit = latest
        return latest

    def has_step(self, step: str) -> bool:
        """Return whether ``step`` has been committed, so retries can be idempotent.

        Steps named ``<source>@<number>`` are committed in order, so only the latest is looked up.
        """
        source, _, offset = step.rpartition("@")
        if source and offset.isdecimal():
            return self.followed(source) >= int(offset)
        return bool(self.file_system.names(self._glob(_marker_file_name(step))))

    def followed(self, source: str) -> int:
        """Return ``position`` as an integer, such as a commit number, or ``CREATION`` if unset."""
        return int(self.position(source) or CREATION)

    def position(self, source: str) -> str | None:
        """Return the offset in ``source`` recorded by the latest ``<source>@<position>`` step."""
        prefix = _marker_file_name(f"{source}@")
        for commit in range(self.last_commit(), CREATION, -1):
            for name in self.file_system.names(self._glob(f"{prefix}*", commit)):
                return unquote(name.removeprefix(prefix))
        return None

    def is_new(self) -> bool:
        """Return whether the table has had no commits since its creation."""
        return self.last_commit() == CREATION

    @contextmanager
    def committing(
        self, step: str = "", *, after: int | None = None
    ) -> Iterator[Draft]:
        """Yield a draft and commit it as ``step`` if the block succeeds.

        The commit fails if one newer than ``after`` exists (default: the latest commit on entry).
        """
        commit_no = (self.last_commit() if after is None else after) + 1
        with self._drafting(commit_no, step) as draft:
            yield draft
        for callback in list(self.on_commit.values()):
            callback(commit_no)

    def write(self, df: DataFrame, step: str = "") -> None:
        """Write ``df`` in its own commit, unless ``step`` is given and already committed."""
        if not (step and self.has_step(step)):
            with self.committing(step) as draft:
                draft.write(df)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't change the returned DataFrame."""
        return self.read_part(ROWS)

    def read_part(self, part: str, commit: int | None = None) -> DataFrame:
        """Read ``part`` from one commit, or from all commits by default."""
        df = self.history(part) if commit is None else self._scan(part, commit)
        return df.drop("commit_no")

    def history(
        self, part: str = ROWS, commits: Sequence[int] | None = None
    ) -> DataFrame:
        """Read ``part`` from ``commits`` (default: all), including the ``commit_no`` column.

        Files from other commits are not listed.
        """
        if self.is_new() if commits is None else not commits:
            # limit(0) lets the optimizer prune joins and unions with this empty relation.
            return self._scan(part, CREATION).limit(0)
        return self._scan(
            part, "*" if commits is None else _glob_alternation(CREATION, *commits)
        )

    def commits_after(self, commit: int) -> range:
        """Return the commit numbers after ``commit``."""
        return range(commit + 1, self.last_commit() + 1)

    def committed_after(self, commit: int, part: str = ROWS) -> DataFrame:
        """Read the rows written to ``part`` after ``commit``."""
        return self.history(part, self.commits_after(commit)).drop("commit_no")

    def appended(self, after: int | None, until: int) -> DataFrame:
        """Read the rows of commits in ``(after, until]``, from the start if ``after`` is None."""
        first_commit = 0 if after is None else after + 1
        return self.history(ROWS, range(first_commit, until + 1)).drop("commit_no")

    def commit_times(self) -> DataFrame:
        """Return each ``commit_no`` with ``committed_at``, when it became visible to readers."""
        markers = [
            self._glob(_marker_file_name("") + "*", commits)
            for commits in (CREATION, "*")
        ]
        df = self.spark.read.option("basePath", self.path).text(markers)
        return df.selectExpr(
            "commit_no", "to_timestamp_ntz(value) AS committed_at"
        ).distinct()

    def folder(self, commit: int, part: str = ROWS) -> str:
        """Return the directory of ``part`` in ``commit``."""
        return f"{self.path}/commit_no={commit}/part={part}"

    def commit_of(self, file_path: str) -> int:
        """Parse the commit number from the path of one of the table's files."""
        return int(file_path.rpartition("/commit_no=")[2].partition("/")[0])

    def select_sql(self, columns: Sequence[str]) -> str:
        """Build a view query. Unlike a DataFrame, it picks up new commits each time it runs."""
        return f"SELECT {_column_list(columns)} FROM {self._files_sql(f'part={ROWS}')}"

    @contextmanager
    def _drafting(self, commit_no: int, step: str) -> Iterator[Draft]:
        with self.file_system.scratch_folder(self.path) as draft_dir:
            yield Draft(self, draft_dir)
            self.file_system.write_file(
                f"{draft_dir}/{_marker_file_name(step)}", str(utc_now()).encode()
            )
            self.file_system.rename(draft_dir, f"{self.path}/commit_no={commit_no}")

    def _glob(self, entry: str, commit: int | str = "*") -> str:
        return f"{escape_glob(self.path)}/commit_no={commit}/{entry}"

    def _scan(self, part: str, commit: int | str) -> DataFrame:
        entry = f"part={part}"
        reader = self.spark.read.schema(self.parts[part]).option("basePath", self.path)
        return reader.parquet(
            self._glob(entry, CREATION), self._glob(entry, commit)
        ).drop("part")

    def _files_sql(
        self, entry: str, file_format: str = "parquet", commits: str = "*"
    ) -> str:
        base_path, creation_path = map(
            string_literal, (self.path, self._glob(entry, CREATION))
        )
        options = f"basePath = {base_path}, path = {creation_path}"
        return (
            f"{file_format}.{identifier(self._glob(entry, commits))} WITH ({options})"
        )

    def _with_newest_sql(self, commits: str = "*") -> str:
        """Build the ``newest`` CTE. Its files are listed first, so its commit is complete."""
        markers = self._files_sql(_marker_file_name("") + "*", "binaryFile", commits)
        return f"WITH newest AS (SELECT max(commit_no) FROM {markers})"


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot. Earlier versions stay readable."""

    def read(self) -> DataFrame:
        return self.read_part(ROWS, None if self.is_new() else self.last_commit())

    def select_sql(self, columns: Sequence[str]) -> str:
        """Build a view query for the latest snapshot among the current and future commits."""
        commits = _glob_alternation(
            CREATION, *_globs_for_numbers_from(max(self.last_commit(), 0))
        )
        return f"""
            {self._with_newest_sql(commits)}
            SELECT {_column_list(columns)} FROM {self._files_sql(f"part={ROWS}", commits=commits)}
            WHERE commit_no = (SELECT * FROM newest)
        """


class RevisableTable(Table):
    """An append-only, merge-on-read table in which a commit can supersede earlier rows by key.

    The cost of a revision scales with the affected rows, not the table size. Rows that don't match
    the SQL predicate ``revisable`` are final and bypass the anti join on read. When a key has many
    rows, the ``spread_by`` columns distinguish them.
    """

    revisable = "true"
    spread_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        **side_schemas: StructType,
    ):
        self.key = key
        side_schemas[SUPERSEDED] = StructType([schema[key]])
        super().__init__(spark, path, schema, **side_schemas)

    def supersede(self, draft: Draft, keys_df: DataFrame) -> DataFrame:
        """Tombstone the keys' earlier revisable rows in ``draft`` and return the distinct keys."""
        draft.write(keys_df.select(self.key).distinct(), SUPERSEDED)
        return draft.read(SUPERSEDED)

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the rows of ``commits`` (default: all), excluding superseded rows."""
        snapshot_filter = f"commit_no <= {self.last_commit()}"
        df = self.history(ROWS, commits).where(snapshot_filter)
        if not self.file_system.names(
            self._glob(f"part={SUPERSEDED}", _AFTER_CREATION)
        ):
            return df.drop("commit_no")
        revisions_df = (
            self.history(SUPERSEDED).where(snapshot_filter).toDF(self.key, "revised_in")
        )
        current_df = join_lookup(
            df.where(self.revisable),
            revisions_df,
            [self.key],
            "left_anti",
            spread_by=self.spread_by,
            condition=F.expr("commit_no < revised_in"),
        )
        return df.where(f"NOT ({self.revisable})").union(current_df).drop("commit_no")

    def select_sql(self, columns: Sequence[str]) -> str:
        key = identifier(self.key)
        select_list = _column_list(columns)
        snapshot_filter = "commit_no <= (SELECT * FROM newest)"
        return f"""
            {self._with_newest_sql()},
            stored AS (SELECT * FROM {self._files_sql(f"part={ROWS}")} WHERE {snapshot_filter}),
            revisions AS (SELECT * FROM {self._files_sql(f"part={SUPERSEDED}")} WHERE {snapshot_filter})
            SELECT {select_list} FROM stored WHERE NOT ({self.revisable})
            UNION ALL
            SELECT {select_list} FROM stored ANTI JOIN revisions
                ON stored.{key} = revisions.{key} AND stored.commit_no < revisions.commit_no
            WHERE {self.revisable}
        """


def _marker_file_name(step: str) -> str:
    """Return the name of the marker file that records which step produced a commit."""
    return "step-" + quote(step, safe="")


def _glob_alternation(*patterns: object) -> str:
    return "{" + ",".join(map(str, patterns)) + "}"


def _globs_for_numbers_from(minimum: int) -> Iterator[str]:
    """Yield glob patterns matching all integers greater than or equal to ``minimum``."""
    digits = str(minimum)
    yield from (digits, "[1-9]" + "?" * len(digits) + "*")
    for index, digit in enumerate(digits):
        if digit != "9":
            yield f"{digits[:index]}[{int(digit) + 1}-9]" + "?" * (
                len(digits) - index - 1
            )


def _column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(identifier, columns))


def _empty_parquet_file(schema: StructType) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(schema.toNullable()).empty_table(), buffer)
    return buffer.getvalue()

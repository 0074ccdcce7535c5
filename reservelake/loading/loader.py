"""The bulk loader: select pending files, parse them, and commit rows, rejects and ledger entries."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.paths import HIDDEN_PATH_PATTERN, is_hidden, parent_folder
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.loading.feeds import Feed
from reservelake.loading.ledger import (
    LoadStatus,
    build_ledger_entries,
    count_records_per_file,
)
from reservelake.loading.parsing import write_rows_and_rejects
from reservelake.loading.planning import (
    get_feed_files,
    flag_files_within_limit,
    exclude_files_in_ledger,
)
from reservelake.loading.raw_table import LEDGER, REJECTS, RawTable
from reservelake.operators.joins import can_broadcast, join_lookup
from reservelake.session import materialize, scratch_area
from reservelake.sources.filesystem import escape_glob
from reservelake.sources.stage import (
    FILES_PER_GROUP,
    Stage,
    StagedFile,
    paginate_files,
    files_to_dataframe,
)
from reservelake.sources.tables import Draft


class OnError(StrEnum):
    """Error policy for an invalid record: skip the record, skip its file, or abort the load."""

    CONTINUE = "continue"
    SKIP_FILE = "skip_file"
    ABORT = "abort"


class _FileBatch(NamedTuple):
    """The files in one commit, both as a DataFrame and as paginated groups."""

    files: DataFrame
    groups: Iterable[list[StagedFile]]


@dataclass(frozen=True)
class Loader:
    """Loads a feed's files into its raw table, once per file version.

    Files are read in groups of ``files_per_group``. A group's rows, rejects and ledger entries are
    committed together, so an interrupted load resumes from the first group not in the ledger.
    With ``OnError.ABORT``, all groups share one commit. Staged files are read once.

    With ``load_per_folder``, each folder is a separate load with its own ID and, under
    ``OnError.ABORT``, its own outcome. Without ``retry_failed``, a failed file is not retried
    until it is replaced.

    Files are selected only by the feed's pattern. If a writer stores in-progress output under
    names starting with ``_`` or ``.``, set ``skip_unfinished`` to record those files in the ledger
    as skipped.
    """

    stage: Stage
    feed: Feed
    table: RawTable
    on_error: OnError = OnError.CONTINUE
    load_per_folder: bool = False
    retry_failed: bool = True
    pipe_name: str | None = None
    files_per_group: int = FILES_PER_GROUP
    skip_unfinished: bool = False

    def load(
        self,
        listing: DataFrame | None = None,
        *,
        force: bool = False,
        size_limit: int = 0,
    ) -> DataFrame:
        """Load pending files from ``listing`` or the whole stage and return the new ledger entries.

        ``force`` also reloads files already in the ledger. ``size_limit`` stops the load after the
        file that brings the cumulative size to at least that many bytes.
        """
        base_commit = self.table.last_commit()
        started_at = utc_now()
        files = get_feed_files(
            self.stage.files() if listing is None else listing, self.feed
        )
        if not force:
            processed_entries = self._settled_entries()
            if listing is not None and listing.isLocal() and can_broadcast(files):
                processed_entries = processed_entries.join(
                    F.broadcast(files), "file_path", "left_semi"
                )
            files = exclude_files_in_ledger(files, processed_entries)
        if size_limit:
            files = flag_files_within_limit(files, size_limit).filter("selected")
        for previous_commit, batch in enumerate(self._deliveries(files), base_commit):
            with scratch_area(self.stage.spark):
                self._commit(batch, started_at, previous_commit)
        return self.table.committed_after(base_commit, LEDGER)

    def _settled_entries(self) -> DataFrame:
        """Return the ledger entries for file versions that this loader should not reprocess."""
        statuses = [LoadStatus.LOADED, LoadStatus.PARTIALLY_LOADED]
        statuses += [] if self.retry_failed else [LoadStatus.LOAD_FAILED]
        statuses += [LoadStatus.LOAD_SKIPPED] if self.skip_unfinished else []
        return self.table.ledger().filter(F.col("status").isin(*map(str, statuses)))

    def _deliveries(self, files: DataFrame) -> Iterator[_FileBatch]:
        if self.on_error is OnError.ABORT:
            files = materialize(files.select(*StagedFile._fields), "pending-files")
            if not files.isEmpty():
                yield _FileBatch(files, paginate_files(files, self.files_per_group))
        else:
            for group in paginate_files(files, self.files_per_group):
                yield _FileBatch(files_to_dataframe(self.stage.spark, group), [group])

    def _commit(self, batch: _FileBatch, started_at: datetime, after: int) -> None:
        table = self.table
        file_system = self.table.file_system
        loaded_at = utc_now()
        audit_cols = {
            "row_no": F.expr("IF(is_rejected, row_no, NULL)"),
            "loaded_at": timestamp_ntz_literal(loaded_at),
        }
        file_groups = (
            [file for file in group if self._reads(file)] for group in batch.groups
        )
        with table.committing(after=after) as draft, draft.workspace() as parsed:
            write_rows_and_rejects(
                self.stage,
                self.feed,
                file_groups,
                parsed.path,
                lambda df: df.withColumns(audit_cols),
            )
            draft.write(
                self._ledger_entries(batch.files, parsed, started_at, loaded_at), LEDGER
            )
            reject_file_names = file_system.names(
                f"{escape_glob(parsed.folder(REJECTS))}/*.parquet"
            )
            if reject_file_names and self.on_error is not OnError.CONTINUE:
                _take_out_withheld_rows(parsed, draft.read(LEDGER))
            file_system.rename(parsed.folder(REJECTS), draft.folder(REJECTS))
            file_system.rename(parsed.folder(), draft.folder())

    def _reads(self, file: StagedFile) -> bool:
        return not (
            self.skip_unfinished and re.search(HIDDEN_PATH_PATTERN, file.file_path)
        )

    def _ledger_entries(
        self, files: DataFrame, parsed: Draft, started_at: datetime, loaded_at: datetime
    ) -> DataFrame:
        load_scope = parent_folder() if self.load_per_folder else F.lit("")
        load_id = F.shiftrightunsigned(
            F.xxhash64(timestamp_ntz_literal(started_at), load_scope), 1
        )
        rejects = parsed.read(REJECTS)
        file_counts = count_records_per_file(files, parsed.read(), rejects).withColumns(
            {
                "load_id": load_id,
                "table_name": F.lit(self.feed.table_name),
                "pipe_name": F.lit(self.pipe_name),
                "load_started_at": timestamp_ntz_literal(started_at),
                "last_load_time": timestamp_ntz_literal(loaded_at),
                "is_unfinished": is_hidden() & F.lit(self.skip_unfinished),
            }
        )
        match self.on_error:
            case OnError.CONTINUE:
                is_withheld = F.lit(False)
            case OnError.SKIP_FILE:
                is_withheld = F.col("error_count") > 0
            case OnError.ABORT:
                error_counts = rejects.groupBy(load_id.alias("load_id")).count()
                file_counts = join_lookup(
                    file_counts,
                    error_counts,
                    ["load_id"],
                    "left",
                    spread_by=["file_path"],
                )
                is_withheld = F.isnotnull("count")
        return build_ledger_entries(file_counts.withColumn("is_withheld", is_withheld))


def _take_out_withheld_rows(parsed: Draft, entries: DataFrame) -> None:
    """Remove rows excluded by the error policy, rewriting only the affected Parquet files."""
    excluded_sources = entries.filter("row_count < row_parsed - error_count").select(
        "file_path"
    )
    file_lineage = parsed.read().select("file_path", "_metadata.file_name").distinct()
    affected_files = (
        file_lineage.join(excluded_sources, "file_path", "left_semi")
        .select("file_name")
        .distinct()
    )
    table = parsed.table
    quarantine = Draft(parsed.table, f"{parsed.path}/tainted")
    file_names = [row.file_name for row in affected_files.collect()]
    for name in file_names:
        table.file_system.rename(
            f"{parsed.folder()}/{name}", f"{quarantine.folder()}/{name}"
        )
    if file_names:
        rows = quarantine.read()
        retained_rows = join_lookup(
            rows, excluded_sources, ["file_path"], "left_anti", spread_by=rows.columns
        )
        retained_rows.write.mode("append").parquet(parsed.folder())

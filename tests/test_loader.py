"""Tests for bulk loading: file selection, error policies, the load ledger and restarts.

All file contents, including the deliberately invalid ones, are synthetic.
"""

import gzip

import pytest

from reservelake.loading import feeds, ledger, planning, rejects
from reservelake.loading import loader as loader_module
from reservelake.loading.loader import Loader, OnError
from reservelake.loading.reloading import reload_known_files
from reservelake.plans import flows
from reservelake.queries.inputs import TABLE_SCHEMAS
from reservelake.schemas import LOAD_LEDGER_SCHEMA, RESULT_KEY, STAGE_LISTING_SCHEMA
from reservelake.sources.stage import paginate_files
from reservelake.sources.tables import Draft
from reservelake.sources.text_files import WHOLE_PACKED_BYTES
from reservelake.streaming.pipes import Pipe
from tests.building import (
    DEFAULT_RESULT,
    SimulatedStop,
    StageFolder,
    create_dataframe,
    stop,
    values,
)

INVALID_ROW = {"run": None}
VALID_LINE = "R1,2026-01-31T08:05:00Z,,COMPLETED,,,,,"


@pytest.fixture
def table(lake):
    return lake.raw(feeds.RESULTS)


def test_stage_listing_is_recursive(stage):
    size_by_path = {
        "empty": 0,
        "a/_SUCCESS": 1,
        "a/b/c/d/actuarial_results.parquet": 5,
        "a/x.log": 2,
    }
    for path, size in size_by_path.items():
        stage.put(path, b"x" * size)

    assert dict(values(stage.files(), "file_path", "size_bytes")) == size_by_path
    assert values(
        planning.summarize_stage_inventory(stage.files()),
        "folder",
        "table_name",
        "total_bytes",
    ) == [
        ("", "NONE", 0),
        ("a", "ACTUARIAL_RESULTS_RAW", 5),
        ("a", "NONE", 3),
    ]


@pytest.mark.parametrize(("count", "sizes"), [(0, []), (4, [2, 2]), (5, [2, 2, 1])])
def test_file_listing_is_paginated_in_path_order(spark, count, sizes):
    paths = [f"file-{i}" for i in range(count)]
    listing_df = create_dataframe(
        spark, STAGE_LISTING_SCHEMA, [(path, 1, "sum") for path in reversed(paths)]
    )
    pages = list(paginate_files(listing_df, 2))
    assert [len(page) for page in pages] == sizes
    assert [file.file_path for page in pages for file in page] == paths


def test_load_writes_valid_rows_rejects_and_ledger_without_modifying_stage(
    stage, table
):
    valid_path = stage.put_results("a", {}, {})
    mixed_path = stage.put_results("b", {}, INVALID_ROW, {"valuation_date": "soon"})
    invalid_path = stage.put_results("c", INVALID_ROW)
    empty_path = stage.put_results("d")
    stage.put("e_actuarial_results.parquet", b"broken")
    for ignored_path in (f"{valid_path}.tmp", valid_path.upper()):
        stage.put(ignored_path, stage.contents()[valid_path])
    original_contents = stage.contents()

    ledger_df = Loader(stage, feeds.RESULTS, table).load()

    columns = (
        "file_path",
        "status",
        "row_parsed",
        "row_count",
        "error_count",
        "first_error_line",
    )
    assert values(ledger_df, *columns) == [
        (valid_path, "LOADED", 2, 2, 0, None),
        (mixed_path, "PARTIALLY_LOADED", 3, 1, 2, 2),
        (invalid_path, "LOAD_FAILED", 1, 0, 1, 1),
        (empty_path, "LOADED", 0, 0, 0, None),
        ("e_actuarial_results.parquet", "LOAD_FAILED", 0, 0, 1, None),
    ]
    assert values(table.read(), "file_path") == [valid_path, valid_path, mixed_path]
    assert values(table.rejects(), "row_no") == [None, 1, 2, 3]
    assert set(values(table.read(), "loaded_at")) == set(
        values(ledger_df, "last_load_time")
    )
    assert stage.contents() == original_contents


def test_files_failing_mid_read_are_rejected_without_blocking_others(stage, table):
    line = "R1,BASE,P1,C1,2025-12-31,IFRS17"
    stage.put_lines("good_results.csv.gz", "header", *[line] * 50)
    # Simulate corruption: a truncated gzip file and a Parquet file with a corrupt page.
    stage.put("cut_results.csv.gz", stage.contents()["good_results.csv.gz"][:-20])
    parquet_bytes = stage.folder.joinpath(stage.put_results("good", {})).read_bytes()
    stage.put(
        "scrambled_actuarial_results.parquet",
        parquet_bytes[:4] + b"\xff" * 40 + parquet_bytes[44:],
    )

    for feed in (feeds.LEGACY_RESULTS, feeds.RESULTS):
        Loader(stage, feed, table).load()

    assert table.read().count() == 51
    assert values(
        table.ledger().filter("row_count = 0"), "file_path", "first_error_message"
    ) == [
        ("cut_results.csv.gz", "UNREADABLE_FILE"),
        ("scrambled_actuarial_results.parquet", "UNREADABLE_FILE"),
    ]


def test_loads_paths_with_special_characters(spark, tmp_path, table):
    stage = StageFolder(spark, tmp_path / "stage 100% [a]")
    paths = sorted(
        stage.put_results(name, {}) for name in ("k=v/é+ü", "{a,b}/*", "a b/50%20#?")
    )
    ledger_df = Loader(stage, feeds.RESULTS, table).load()
    assert values(ledger_df, "file_path", "row_count") == [(path, 1) for path in paths]


@pytest.mark.parametrize("by_pipe", [False, True])
def test_file_selection_depends_only_on_feed_pattern(stage, table, by_pipe):
    names = (
        "a/1 _backfill/2 a/_3 a/.4 2026-01-31T08:05 [08:05]/6 _spark_metadata/7".split()
    )
    run_by_path = {stage.put_results(name, {"run": name}): name for name in names}

    if by_pipe:
        Pipe(stage, feeds.RESULTS, table).catch_up()
    else:
        Loader(stage, feeds.RESULTS, table).load()

    assert values(table.read(), "file_path", "run") == sorted(run_by_path.items())
    assert values(table.ledger().filter("status = 'LOADED'"), "file_path") == sorted(
        run_by_path
    )


def test_skipping_unfinished_files_is_opt_in_and_recorded_in_ledger(stage, table):
    stage.put_results("_temporary/a", {})
    skipping_loader = Loader(stage, feeds.RESULTS, table, skip_unfinished=True)

    assert values(skipping_loader.load(), "status", "first_error_message") == [
        ("LOAD_SKIPPED", "UNFINISHED_FILE")
    ]
    assert skipping_loader.load().isEmpty() and table.read().isEmpty()
    assert values(Loader(stage, feeds.RESULTS, table).load(), "status") == ["LOADED"]


def test_truncated_or_corrupt_gzip_files_load_no_rows(stage, lake):
    line = b"R1,BASE,P1,C1,2025-12-31,IFRS17\n"
    first_member = gzip.compress(b"header\n" + line)
    second_member = gzip.compress(line + b"bad\n")
    valid_gzip = first_member + second_member
    corrupt_gzips = [
        valid_gzip[:size]
        for size in range(len(valid_gzip))
        if size != len(first_member)
    ]
    corrupt_gzips += [
        valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        valid_gzip + b"junk",
        b"<html>Not found</html>",
    ]
    for i, content in enumerate([valid_gzip, *corrupt_gzips]):
        stage.put(f"{i:03}_results.csv.gz", content)

    load_results_df = flows.load_results_with_integrity_check(stage, lake)

    assert values(load_results_df, *load_results_df.columns[1:]) == [
        (False, "PARTIALLY_LOADED", 3, 2, 1),
        *[(True, "LOAD_FAILED", None, 0, 1)] * len(corrupt_gzips),
    ]
    flows.load_results_with_integrity_check(stage, lake)
    assert lake.raw(feeds.RESULTS).read().count() == 2


@pytest.mark.parametrize("is_suspect", [True, False])
def test_large_gzip_file_loads_despite_truncated_files_in_batch(
    stage, lake, table, is_suspect
):
    lines = b"R1,BASE,P1,C1,2025-12-31,IFRS17\n" * 2500
    valid_gzip = gzip.compress(b"header\n" + lines + b"bad\n" + lines, compresslevel=0)
    assert len(valid_gzip) > WHOLE_PACKED_BYTES
    stage.put("long_results.csv.gz", valid_gzip)
    stage.put("cut_results.csv.gz", valid_gzip[:1000])
    stage.put("long_cut_results.csv.gz", valid_gzip[:-20])

    if is_suspect:
        flows.load_results_with_integrity_check(stage, lake)
    else:
        Loader(stage, feeds.LEGACY_RESULTS, table).load()

    assert values(
        table.ledger(), "file_path", "status", "row_count", "first_error_line"
    ) == [
        ("cut_results.csv.gz", "LOAD_FAILED", 0, None),
        ("long_cut_results.csv.gz", "LOAD_FAILED", 0, None),
        ("long_results.csv.gz", "PARTIALLY_LOADED", 5000, 2502),
    ]
    assert values(table.read(), "file_path") == ["long_results.csv.gz"] * 5000


def test_forced_reload_loads_only_known_files_and_counts_duplicates(stage, table):
    loader = Loader(stage, feeds.RESULTS, table)
    stage.put_results("loaded", {}, {})
    stage.put_results("failed", {"run": "R2"}, INVALID_ROW)
    Loader(stage, feeds.RESULTS, table, OnError.SKIP_FILE).load()
    unknown_path = stage.put_results("unknown", {})

    reloaded_df = reload_known_files(loader, RESULT_KEY)

    assert values(reloaded_df, "run", "loaded_before", "copies_before") == [
        ("R1", True, 2),
        ("R1", True, 2),
        ("R2", False, 0),
    ]
    assert values(loader.load(), "file_path") == [unknown_path]


def test_skipping_invalid_file_does_not_rewrite_valid_output(
    stage, table, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    monkeypatch.setattr("reservelake.sources.stage.TINY_FILE_BYTES", 0)
    stage.put_results("clean", {"run": "clean"})
    stage.put_results("dirty", {"run": "dirty"}, INVALID_ROW)
    original_remove_rows = loader_module._take_out_withheld_rows
    initial_output = []

    def remove_rows_spy(parsed, ledger_entries):
        initial_output.extend(values(parsed.read(), "run", "_metadata.file_name"))
        original_remove_rows(parsed, ledger_entries)

    monkeypatch.setattr(loader_module, "_take_out_withheld_rows", remove_rows_spy)
    Loader(stage, feeds.RESULTS, table, OnError.SKIP_FILE).load()

    assert len(initial_output) == 2
    assert values(table.read(), "run", "_metadata.file_name") == initial_output[:1]


@pytest.mark.parametrize("files_per_group", [1, 10_000])
def test_latest_load_is_independent_of_page_size(stage, lake, files_per_group):
    table = lake.raw(feeds.RUN_METADATA)
    for folder in ("m/2026-01", "m/2026-01-redo"):
        stage.put_lines(f"{folder}/run_metadata.csv", "header", "bad")
    options = {"load_per_folder": True, "files_per_group": files_per_group}
    Loader(stage, feeds.RUN_METADATA, table, **options).load()
    assert values(rejects.get_rejects_for_load(table), "folder") == ["m/2026-01-redo"]


def test_file_is_reloaded_only_when_changed_or_forced(stage, table):
    loader = Loader(stage, feeds.RESULTS, table)
    stage.put_results("a", {"run": "A"})
    changed_path = stage.put_results("b", {"run": "B"})
    loader.load()

    assert loader.load().isEmpty()
    stage.put_results("b", {"run": "B restated"})
    load_results_df = ledger.get_file_load_results(stage.files(), loader.load())
    assert values(load_results_df.filter("status != 'LOAD_SKIPPED'"), "file_path") == [
        changed_path
    ]
    assert values(table.read(), "run") == ["A", "B", "B restated"]

    loader.load(force=True)
    assert values(table.read(), "run") == ["A", "A", "B", "B restated", "B restated"]


def test_size_limit_defers_remaining_files_to_next_load(stage, table):
    max_file_size = max(
        len(stage.contents()[path])
        for path in [stage.put_results(name, {}) for name in "abc"]
    )
    loader = Loader(stage, feeds.RESULTS, table)
    assert [loader.load(size_limit=max_file_size + 1).count() for _ in range(2)] == [
        2,
        1,
    ]


@pytest.mark.parametrize(
    ("on_error", "per_folder", "loaded"),
    [
        (OnError.SKIP_FILE, False, ["x/clean", "y/clean"]),
        (OnError.ABORT, True, ["y/clean"]),
        (OnError.ABORT, False, []),
    ],
)
def test_error_policy_skips_file_or_aborts_load(
    stage, table, on_error, per_folder, loaded
):
    for name in ("x/clean", "y/clean"):
        stage.put_results(name, {"run": name})
    stage.put_results("x/dirty", {"run": "x/dirty"}, INVALID_ROW)

    ledger_df = Loader(
        stage, feeds.RESULTS, table, on_error, per_folder, files_per_group=1
    ).load()

    assert values(table.read(), "run") == loaded
    assert sum(values(ledger_df, "row_count")) == len(loaded)
    assert values(ledger_df, "status").count("LOAD_FAILED") == 3 - len(loaded)
    assert table.rejects().count() == 1


def test_crash_between_data_and_ledger_writes_does_not_lose_or_duplicate_rows(
    stage, table, monkeypatch
):
    for name in "abc":
        stage.put_results(name, {"run": name})
    loader = Loader(stage, feeds.RESULTS, table, files_per_group=2)
    original_write = Draft.write

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(
            Draft,
            "write",
            lambda *args: original_write(*args) if table.is_new() else stop(),
        )
        loader.load()
    assert values(table.read(), "run") == ["a", "b"]

    assert loader.load().count() == 1
    assert values(table.read(), "run") == ["a", "b", "c"]


def test_concurrent_load_conflict_fails_without_duplicating_rows(
    stage, table, monkeypatch
):
    stage.put_results("a", {})
    loader = Loader(stage, feeds.RESULTS, table)

    def read_ledger_then_run_concurrent_load():
        monkeypatch.undo()
        stale_ledger_df = table.ledger()
        loader.load()
        return stale_ledger_df

    monkeypatch.setattr(table, "ledger", read_ledger_then_run_concurrent_load)
    with pytest.raises(FileExistsError):
        loader.load()
    assert table.read().count() == 1


def test_load_coalesces_small_files(spark, stage, table):
    content = stage.folder.joinpath(stage.put_results("0", {})).read_bytes()
    file_count = 40 * spark.sparkContext.defaultParallelism
    for i in range(1, file_count):
        stage.put(f"{i}_actuarial_results.parquet", content)

    Loader(stage, feeds.RESULTS, table).load()

    output_files = [file for file in table.read().inputFiles() if "commit_no=0" in file]
    assert table.read().count() == file_count
    assert len(output_files) <= spark.sparkContext.defaultParallelism


def test_dry_run_reports_rejects_without_writing(stage, lake):
    feed = feeds.LEGACY_RESULTS
    stage.put_lines(
        "results.csv.gz", "header", "R1,B,P,C,2025-12-31,S", "", "R1,B,P,C,never,", '"'
    )
    stage.put("cut_results.csv.gz", stage.contents()["results.csv.gz"][:-20])

    validation_errors = values(
        rejects.validate_staged_files(stage, feed),
        "line_no",
        "error_kind",
        "column_name",
    )

    assert validation_errors == [
        (None, "UNREADABLE_FILE", None),
        (3, "MISSING", "run_id"),
        (4, "BAD_VALUE", "valuation_date"),
        (5, "BAD_QUOTING", None),
    ]
    assert list(stage.folder.parent.iterdir()) == [stage.folder]
    Loader(stage, feed, lake.raw(feed)).load()
    assert values(lake.raw(feed).rejects(), "row_no") == [None, 3, 4, 5]


def test_rejects_of_past_loads_are_read_from_table(stage, lake):
    table = lake.raw(feeds.RUN_METADATA)
    loader = Loader(stage, feeds.RUN_METADATA, table, load_per_folder=True)
    stage.put_lines("day1/run_metadata.csv", "header", VALID_LINE, "R1,never,,,,,,,")
    stage.put_lines("day2/run_metadata.csv", "header", "", VALID_LINE)
    first_load_id = dict(values(loader.load(), "file_path", "load_id"))[
        "day1/run_metadata.csv"
    ]
    for day in ("day1", "day2"):
        stage.put_lines(f"{day}/run_metadata.csv", "header", VALID_LINE)

    columns = ("folder", "line_no", "error_kind", "column_name")
    assert values(rejects.get_rejects_for_load(table), *columns) == [
        ("day2", 2, "FIELD_COUNT", None)
    ]
    loader.load()
    assert rejects.get_rejects_for_load(table).isEmpty()
    first_rejects_df = rejects.get_rejects_for_load(table, first_load_id)
    assert values(first_rejects_df, *columns) == [("day1", 3, "MISSING", "status")]


def test_quarantine_stores_each_invalid_value_once_with_source_record(spark, lake):
    valid_row = DEFAULT_RESULT | {
        "file_path": "actuarial_results.parquet",
        "valuation_date": "2025-12-31",
    }
    invalid_row = valid_row | {"row_no": 2, "run_id": None, "risk_adjustment": 1e20}
    staged_df = create_dataframe(
        spark, TABLE_SCHEMAS["staged_results"], [valid_row | {"row_no": 1}, invalid_row]
    )
    quarantine = rejects.QuarantineTable(spark, lake.path("raw", "quarantine"))

    for _ in range(2):
        quarantine.add(rejects.find_invalid_values(staged_df, feeds.RESULTS))

    quarantined_df = quarantine.read()
    assert values(quarantined_df, "row_no", "column_name") == [
        (2, "risk_adjustment"),
        (2, "run_id"),
    ]
    assert all(
        '"risk_adjustment":1.0E20' in record
        for record in values(quarantined_df, "rejected_record")
    )


def test_pending_files_include_reason_and_attempt_count(spark):
    def make_entry(name, status, checksum="now", table=feeds.RUN_METADATA.table_name):
        path = f"{name}_run_metadata.csv"
        return {
            "file_path": path,
            "table_name": table,
            "status": status,
            "checksum": checksum,
        }

    ledger_entries = [
        make_entry("changed", "LOADED", checksum="before"),
        make_entry("changed", "LOAD_FAILED"),
        make_entry("done", "LOAD_FAILED"),
        make_entry("done", "PARTIALLY_LOADED"),
        make_entry("elsewhere", "LOADED", table="OTHER"),
        make_entry("failed", "LOAD_FAILED"),
        make_entry("unknown", "LOADED", checksum=None),
    ]
    paths = {"notes.txt", *(entry["file_path"] for entry in ledger_entries)}
    listing_df = create_dataframe(
        spark, STAGE_LISTING_SCHEMA, [(path, 1, "now") for path in paths]
    )

    pending_df = planning.explain_pending_files(
        listing_df, create_dataframe(spark, LOAD_LEDGER_SCHEMA, ledger_entries)
    )

    assert values(pending_df, "file_path", "reason", "attempts") == [
        ("changed_run_metadata.csv", "CHANGED", 2),
        ("elsewhere_run_metadata.csv", "NEW", 0),
        ("failed_run_metadata.csv", "RETRY", 1),
        ("unknown_run_metadata.csv", "CHANGED", 1),
    ]

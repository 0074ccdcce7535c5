"""Tests for parsing Parquet, CSV and JSON files into records.

All file contents are synthetic, including the deliberately corrupted ones.
"""

import gzip
import json
import math
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from reservelake import schemas
from reservelake.loading import feeds
from reservelake.loading.csv_format import CsvFormat
from reservelake.loading.parsing import read_records
from reservelake.sources import text_files
from reservelake.sources.stage import paginate_files
from tests.building import DEFAULT_RESULT, get_physical_plan, values

HEADER = ",".join(schemas.RUN_METADATA_SCHEMA.names)
TIME = "2026-01-31T08:05:00Z"


def read(stage, feed):
    """Return records sorted by file and row number, with ``faults`` formatted as a string."""
    records = [row.asDict() for row in read_records(stage, feed).collect()]
    for record in records:
        errors = [" ".join(filter(None, error)) for error in record["faults"] or []]
        assert record["is_rejected"] == bool(errors)
        record["faults"] = ", ".join(errors)
    return sorted(
        records, key=lambda record: (record["file_path"], record["row_no"] or 0)
    )


def get_column_values(records, column):
    return [record[column] for record in records]


def build_metadata_line(**overrides):
    defaults = {"run_id": "R1", "run_start_ts": TIME, "status": "COMPLETED"}
    return ",".join(
        (defaults | overrides).get(name, "")
        for name in schemas.RUN_METADATA_SCHEMA.names
    )


def test_parquet_values_are_cast_or_reported_as_errors(stage):
    cases = [
        ({"csm": 2.675, "run": ""}, ""),
        ({"point": None}, "model_point_id MISSING"),
        ({"valuation_date": "2025-02-29"}, "valuation_date BAD_DATE"),
        ({"valuation_date": "2025-1-5"}, "valuation_date BAD_DATE"),
        ({"valuation_date": "2025-12-31 "}, "valuation_date BAD_DATE"),
        ({"valuation_date": ""}, "valuation_date BAD_DATE"),
        ({"ra": math.nan}, "risk_adjustment NOT_FINITE"),
        ({"ra": -1e16}, "risk_adjustment OUT_OF_RANGE"),
        ({"run": None, "ra": -math.inf}, "run_id MISSING, risk_adjustment NOT_FINITE"),
    ]
    stage.put_results("a", *(row for row, _ in cases))

    records = read(stage, feeds.RESULTS)

    assert get_column_values(records, "faults") == [errors for _, errors in cases]
    assert get_column_values(records, "row_no") == list(range(1, len(cases) + 1))
    assert records[0]["contractual_service_margin"] == Decimal("2.68")
    assert json.loads(records[2]["rejected_record"])["valuation_date"] == "2025-02-29"


def test_rejects_out_of_range_projection_months_and_discount_factors(stage):
    months = [-999_999, 1_000_000, -(2**63), 1]
    factors = [9999.99999999, 1.0, None, 9999.999999996]
    value_columns = {"projection_month": months, "discount_factor": factors}
    key_columns = dict.fromkeys(schemas.PROJECTION_KEY, ["x"] * len(months))
    stage.put_table(
        "cashflow_projections.parquet", pa.table(value_columns | key_columns)
    )

    assert get_column_values(read(stage, feeds.CASHFLOWS), "faults") == [
        "",
        "projection_month OUT_OF_RANGE",
        "projection_month OUT_OF_RANGE",
        "discount_factor OUT_OF_RANGE",
    ]


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_parquet_columns_resolve_by_name_regardless_of_order_case_and_type(
    stage, configure, case_sensitive
):
    configure("spark.sql.caseSensitive", case_sensitive)
    base_row = DEFAULT_RESULT | {"valuation_date": "2025-12-31"}
    schema_variants = [
        {name.upper(): value for name, value in reversed(base_row.items())}
        | {"Risk_Adjustment": 7.0},
        DEFAULT_RESULT | {"risk_adjustment": Decimal("7.004"), "unknown": [1, 2]},
        base_row | {"risk_adjustment": 7, "loss_component": None},
        base_row | {"risk_adjustment": "7"},
    ]
    for i, row in enumerate(schema_variants):
        stage.put_table(f"actuarial_results_{i}.parquet", pa.Table.from_pylist([row]))

    records = read(stage, feeds.RESULTS)

    assert get_column_values(records, "faults") == [""] * 4
    assert get_column_values(records, "risk_adjustment") == [7] * 4
    assert get_column_values(records, "valuation_date") == [date(2025, 12, 31)] * 4
    assert get_column_values(records, "loss_component") == [None] * 4


def test_unreadable_parquet_file_does_not_affect_other_files(stage):
    stage.put_results("a", {})
    stage.put("b_actuarial_results.parquet", b"not Parquet at all")
    stage.put("c_actuarial_results.parquet", b"")
    stage.put_table(
        "d_actuarial_results.parquet", pa.table({"run_id": ["x"], "RUN_ID": ["y"]})
    )
    stage.put_table("e_actuarial_results.parquet", pa.table({"run_id": [["nested"]]}))

    assert get_column_values(read(stage, feeds.RESULTS), "faults") == [
        "",
        *["UNREADABLE_FILE"] * 4,
    ]


def test_csv_fields_are_unquoted_and_trimmed(stage):
    cases = {
        "plain": "plain",
        "  padded ": "padded",
        '"a, b"': "a, b",
        ' "say ""hi""" ': 'say "hi"',
        '""""': '"',
        '""': None,
        " NULL ": None,
        "NA": None,
        "N/A": "N/A",
        "Null": "Null",
        "7.0-β": "7.0-β",
        '"' + 'long, ""text"" ' * 20_000 + '"': ('long, "text" ' * 20_000).strip(),
    }
    stage.put_lines(
        "run_metadata.csv",
        HEADER,
        *(build_metadata_line(model_version=c) for c in cases),
    )

    records = read(stage, feeds.RUN_METADATA)

    assert get_column_values(records, "model_version") == list(cases.values())
    assert set(get_column_values(records, "run_start_ts")) == {
        datetime(2026, 1, 31, 8, 5)
    }
    assert set(get_column_values(records, "faults")) == {""}


def test_csv_parsing_matches_reference_parser_for_all_short_lines(stage):
    def parse_line(line):
        tokens, in_quotes = [""], False
        for char in line:
            in_quotes ^= char == '"'
            if char == "," and not in_quotes:
                tokens.append("")
            else:
                tokens[-1] += char
        fields = []
        for token in map(str.strip, tokens):
            is_quoted = len(token) > 1 and token[0] == token[-1] == '"'
            if '"' in (token[1:-1].replace('""', "") if is_quoted else token):
                return "BAD_QUOTING"
            fields.append(
                token[1:-1].replace('""', '"').strip() if is_quoted else token
            )
        return fields

    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a", ', repeat=length)
    ]
    schema = schemas.columns(**{f"field{i}": schemas.TEXT for i in range(8)})
    tolerant_format = CsvFormat(null_tokens=(), exact_field_count=False)
    stage.put_lines("all.csv", "header", *lines)

    records = read(stage, feeds.Feed("LINES", schema, ".*", tolerant_format))

    assert [
        record["faults"]
        or [record[name] for name in schema.names if record[name] is not None]
        for record in records
    ] == [parse_line(line) for line in lines]


def test_reports_every_invalid_csv_line(stage):
    cases = {
        build_metadata_line(
            node_count="+000064", total_compute_seconds="-999999999999"
        ): "",
        "": "FIELD_COUNT",
        build_metadata_line() + ",": "FIELD_COUNT",
        build_metadata_line(model_version='"open'): "BAD_QUOTING",
        build_metadata_line(model_version='"a"b'): "BAD_QUOTING",
        build_metadata_line(status="null"): "status MISSING",
        build_metadata_line(node_count="1234567"): "node_count BAD_VALUE",
        build_metadata_line(node_count="8.0"): "node_count BAD_VALUE",
        build_metadata_line(node_count="٨"): "node_count BAD_VALUE",
        build_metadata_line(run_end_ts="2026-01-31 08:05:00"): "run_end_ts BAD_VALUE",
        build_metadata_line(run_end_ts="2026-02-30T08:05:00Z"): "run_end_ts BAD_VALUE",
        build_metadata_line(run_end_ts="2026-01-31T24:00:00Z"): "run_end_ts BAD_VALUE",
        build_metadata_line(run_end_ts="2026-01-31T23:59:60Z"): "run_end_ts BAD_VALUE",
    }
    stage.put_lines("run_metadata.csv", 'line 1 is skipped, "whatever it says', *cases)

    records = read(stage, feeds.RUN_METADATA)

    assert get_column_values(records, "faults") == list(cases.values())
    assert get_column_values(records, "row_no") == list(range(2, len(cases) + 2))
    assert get_column_values(records, "rejected_record")[1:] == list(cases)[1:]


def test_tolerant_format_pads_and_truncates_records(stage):
    line_prefix = "R1,BASE,P1,C1,2025-12-31,IFRS17"
    amounts = ["-1.005", "N/A", "1" + ",0" * 9, "1e3", ".5", "9999999999999999.995"]
    stage.put_lines(
        "results.csv.gz",
        "header",
        line_prefix,
        *(f"{line_prefix},{text}" for text in amounts),
    )

    records = read(stage, feeds.LEGACY_RESULTS)

    column = "present_value_future_cashflows"
    assert get_column_values(records, column)[:4] == [None, Decimal("-1.01"), None, 1]
    assert (
        get_column_values(records, "faults") == [""] * 4 + [f"{column} BAD_VALUE"] * 3
    )


def test_csv_columns_resolve_by_header_per_file(stage):
    reordered_header = ' "STATUS" ,Run_Id,unknown,run_start_ts,run_id'
    crlf_content = f"run_start_ts,run_id,status\r\n{TIME},R2,B,surplus\r\n"
    stage.put_lines("a_run_metadata.csv", reordered_header, f"A,R1,,{TIME},R9")
    stage.put("b_run_metadata.csv", crlf_content.encode("utf-8-sig"))
    stage.put_lines("c_run_metadata.csv", "run_id,status", "R3,C")
    stage.put_lines("d_run_metadata.csv", f'"{HEADER}', build_metadata_line())

    tolerant_records = read(stage, feeds.RUN_METADATA_TOLERANT)
    strict_records = read(stage, feeds.RUN_METADATA_BY_HEADER)

    assert [(r["run_id"], r["status"]) for r in tolerant_records[:2]] == [
        ("R1", "A"),
        ("R2", "B"),
    ]
    assert get_column_values(tolerant_records, "faults") == [
        "",
        "",
        "run_start_ts MISSING",
        "BAD_HEADER",
    ]
    assert get_column_values(strict_records, "faults") == [
        "",
        "FIELD_COUNT",
        "run_start_ts MISSING",
        "BAD_HEADER",
    ]


def test_large_file_line_numbers_are_sequential_across_partitions(
    stage, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    for threshold_name in ("WHOLE_FILE_BYTES", "WHOLE_PACKED_BYTES"):
        monkeypatch.setattr(text_files, threshold_name, 500)
    lines_by_path = {
        "large.csv": [
            f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 2000)
        ],
        "large.csv.gz": [f"packed {line_no}" for line_no in range(1, 1000)],
        "small.csv": ["only", "two"],
    }
    for path, lines in lines_by_path.items():
        stage.put_lines(path, *lines)

    lines_df = text_files.read_lines(stage, next(paginate_files(stage.files())))

    assert values(lines_df, "file_path", "line_no", "line_text", "header") == [
        (path, line_no, line, lines[0])
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_large_file_is_written_in_order_from_sorted_slices(spark, stage, monkeypatch):
    monkeypatch.setattr(text_files, "ROWS_PER_SLICE", 7)
    ids_df = spark.range(1, 100).repartition(5)
    lines_df = ids_df.selectExpr(
        "'a.csv' AS file_path", "id AS line_no", "string(id) AS line_text"
    )
    text_files.write_text_files(lines_df, stage)
    assert stage.contents() == {
        "a.csv": "".join(f"{n}\n" for n in range(1, 100)).encode()
    }


def test_spark_detects_truncated_gzip_members(stage, configure):
    first_member = gzip.compress(b"a\nb\n")
    second_member = gzip.compress(b"c\n")
    for size in range(1, len(first_member + second_member) + 1):
        stage.put(f"{size}.gz", (first_member + second_member)[:size])
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    lines_df = text_files.read_short_files(stage, next(paginate_files(stage.files())))
    assert set(values(lines_df, "file_path")) == {
        f"{len(first_member)}.gz",
        f"{len(first_member + second_member)}.gz",
    }


@pytest.mark.parametrize("feed", [feeds.RUN_METADATA, feeds.RUN_METADATA_BY_HEADER])
def test_large_csv_read_is_single_pass_and_matches_whole_file_read(
    stage, configure, monkeypatch, feed
):
    def collect_records():
        records_df = read_records(stage, replace(feed, pattern=".*"))
        numbered_df = records_df.selectExpr(
            "*", "IF(is_rejected, row_no, NULL) AS line_no"
        )
        return values(numbered_df, "file_path", "line_no", "run_id", "rejected_record")

    lines = [
        build_metadata_line(run_id=f"R{n % 90}") if n % 7 else ["", HEADER][n % 2]
        for n in range(400)
    ]
    stage.put("a.csv", "\r\n".join([HEADER, *lines]).encode("utf-8-sig"))
    stage.put_lines("no_header.csv", *lines[1:])
    stage.put_lines("_b.csv", HEADER, *lines[:20])
    stage.put_lines("packed.csv.gz", HEADER, *lines[:60])
    stage.put_lines("huge.csv.gz", HEADER, *lines * 20)
    whole_file_records = collect_records()
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "1")
    for threshold_name in ("WHOLE_FILE_BYTES", "WHOLE_PACKED_BYTES"):
        monkeypatch.setattr(text_files, threshold_name, 200)
    monkeypatch.setattr(text_files, "LARGE_GZIP_BYTES", 600)

    assert collect_records() == whole_file_records

    records_df = feed.file_format.read(
        stage, next(paginate_files(stage.matching("a.csv"))), feed.schema
    )
    plan_nodes = get_physical_plan(records_df).split("\n\n")
    assert records_df.inputFiles() == [(stage.folder / "a.csv").as_uri()]
    assert not [
        node
        for node in plan_nodes
        if "line_text" in node and re.search("Arrow|Exchange", node)
    ]


def test_duplicate_json_keys_do_not_invalidate_record_or_file(stage):
    run_fields = f'"run_start_ts": "{TIME}", "status": "OK", "run_id": "R1"'
    elements = (
        f'{{{run_fields}, "note": 1, "note": 2}}, {{{run_fields}, "run_id": "R2"}}'
    )
    stage.put("config.json", f"[{elements}]".encode())
    assert get_column_values(read(stage, feeds.RUN_CONFIG), "run_id") == ["R1", "R2"]


def test_json_values_must_match_schema_types(stage):
    run = {"run_id": " R1 ", "run_start_ts": TIME, "status": "OK"}
    cases = [
        (run | {"scenarios": ["B", "A"], "node_count": -8, "grid": {"run_id": 5}}, ""),
        (run | {"scenarios": [], "node_count": None}, ""),
        (run | {"status": None}, "status MISSING"),
        (run | {"run_id": 17}, "run_id BAD_VALUE"),
        (run | {"node_count": "8"}, "node_count BAD_VALUE"),
        (run | {"node_count": 8.0}, "node_count BAD_VALUE"),
        (run | {"node_count": True}, "node_count BAD_VALUE"),
        (run | {"node_count": 10**6}, "node_count BAD_VALUE"),
        (run | {"scenarios": ["A", 1]}, "scenarios BAD_VALUE"),
        (run | {"scenarios": ["A", None]}, "scenarios BAD_VALUE"),
        (run | {"scenarios": "A"}, "scenarios BAD_VALUE"),
        ([run], "NOT_AN_OBJECT"),
        (None, "NOT_AN_OBJECT"),
    ]
    stage.put(
        "config.json", json.dumps([element for element, _ in cases], indent=2).encode()
    )

    records = read(stage, feeds.RUN_CONFIG)

    assert get_column_values(records, "faults") == [errors for _, errors in cases]
    assert get_column_values(records, "scenarios")[:2] == [["B", "A"], []]
    assert (records[0]["run_id"], records[0]["node_count"]) == (" R1 ", -8)


def test_rejects_entire_file_when_json_is_malformed(stage):
    run_json = json.dumps({"run_id": "R1", "run_start_ts": TIME, "status": "OK"})
    valid = [run_json, f"\n [{run_json}]\n"]
    invalid = [
        f"[{run_json}, {run_json[:20]}",
        f"[{run_json}] x",
        f"{run_json},{run_json}",
        f"[{run_json},]",
        f"[{run_json}]}}",
        " ",
    ]
    invalid.append(run_json.replace('"', "'"))
    for i, text in enumerate([*valid, *invalid, "[]"]):
        stage.put(f"{i:02}.json", text.encode())

    errors = get_column_values(read(stage, feeds.RUN_CONFIG), "faults")

    assert errors == [""] * len(valid) + ["UNREADABLE_FILE"] * len(invalid)


def test_feed_without_files_returns_empty_dataframe_with_full_schema(stage):
    stage.put_results("a", {})
    empty_df = read_records(stage, replace(feeds.RESULTS, pattern="other"))
    assert empty_df.isEmpty()
    assert sorted(empty_df.dtypes) == sorted(read_records(stage, feeds.RESULTS).dtypes)

"""Tests for published views, row-level access control and data shares."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from reservelake.operators.enrichment import enrich
from reservelake.operators.summary import SUMMARY_COLUMNS
from reservelake.plans.flows import build_derived_tables_flow, build_shared_tables_flow
from reservelake.plans.layer_catalog import LayerCatalog
from reservelake.publishing.entitlements import filter_view_for_consumer
from reservelake.publishing.shares import AMOUNT_COLUMN_BY_VIEW, Share
from reservelake.publishing.views import (
    COMPARISON_VIEW,
    DETAIL_COLUMNS,
    DETAIL_VIEW,
    SUMMARY_VIEW,
)
from reservelake.schemas import (
    CASHFLOWS_RAW,
    ENTITLEMENTS,
    RESULTS_RAW,
    RUN_METADATA_RAW,
)
from reservelake.sources.filesystem import FileSystem
from reservelake.sources.tables import SnapshotTable
from tests.building import (
    SimulatedStop,
    cashflows,
    create_dataframe,
    metadata,
    get_physical_plan,
    results,
    stop,
    values,
)
from tests.comparing import assert_same_rows

# Synthetic entitlements as (consumer, standard, cohort, revoked) tuples.
GRANTS = [
    ("overlapping", "IFRS17", "*", False),
    ("overlapping", "*", "C1", False),
    ("overlapping", "IFRS17", "C1", False),
    ("overlapping", "IFRS17", "C1", True),
    ("narrow", "USGAAP", "C2", False),
    ("revoked", "*", "*", True),
    ("undecided", "*", "*", None),
    ("misspelt", "ifrs17", "*", False),
    ("misspelt", "*", None, False),
    (None, "*", "*", False),
]


@pytest.fixture
def enriched(spark):
    scopes = [("IFRS17", "C1"), ("IFRS17", "C2"), ("USGAAP", "C1"), ("USGAAP", "C2")]
    rows = [
        {"standard": standard, "cohort": cohort, "bel": 10**i}
        for i, (standard, cohort) in enumerate(scopes)
    ]
    return enrich(results(spark, *rows), metadata(spark, {}))


def test_views_expose_only_business_columns_and_reflect_each_refresh(
    spark, lake, enriched
):
    assert lake.publish_summary().columns == list(SUMMARY_COLUMNS)
    assert lake.publish_detail().columns == list(DETAIL_COLUMNS)

    for refresh_count in (1, 2):
        lake.enriched.write(enriched)
        lake.summary.follow(lake.enriched)
        assert spark.table(DETAIL_VIEW).count() == 4 * refresh_count
        assert (
            values(spark.table(SUMMARY_VIEW), "model_point_count")
            == [refresh_count] * 4
        )

    for view in (SUMMARY_VIEW, DETAIL_VIEW):
        for hidden_column in ("commit_no", "_metadata.file_path"):
            with pytest.raises(AnalysisException):
                spark.sql(f"SELECT {hidden_column} FROM {view}")


@pytest.mark.parametrize(
    ("consumer", "visible"),
    [
        ("overlapping", [1, 10, 100]),
        ("narrow", [1000]),
        ("revoked", []),
        ("undecided", []),
        ("misspelt", []),
        ("stranger", []),
    ],
)
def test_consumer_view_returns_entitled_rows_without_duplicates(
    spark, enriched, consumer, visible
):
    entitlements_df = create_dataframe(spark, ENTITLEMENTS, GRANTS)
    filtered_df = filter_view_for_consumer(
        enriched.select(*DETAIL_COLUMNS), entitlements_df, consumer
    )
    assert filtered_df.columns == list(DETAIL_COLUMNS)
    assert values(filtered_df, "bel") == visible


def read_consumer_view(share, consumer_id, view_name):
    """Read all Parquet files for one view from a consumer's share directory."""
    files = Path(share.live.removeprefix("file:"), f"consumer_id={consumer_id}").rglob(
        "*.parquet"
    )
    return pq.read_table(
        [file for file in files if f"view_name={view_name}" in file.parts],
        partitioning=None,
    )


def read_net_liabilities(share, consumer_id):
    return sorted(
        read_consumer_view(share, consumer_id, DETAIL_VIEW)["net_liability"].to_pylist()
    )


def test_share_contains_only_entitled_data_and_removes_revoked_data(
    spark, lake, enriched, tmp_path
):
    lake.enriched.write(enriched)
    share = Share(lake.enriched, str(tmp_path))
    live_dir = tmp_path / "live"

    manifest_df = share.refresh(create_dataframe(spark, ENTITLEMENTS, GRANTS))

    expected_totals = [("misspelt", 0, 0), ("narrow", 1, 1000), ("overlapping", 3, 111)]
    assert values(
        manifest_df, "consumer_id", "view_name", "row_count", "total_net_liability"
    ) == [
        (consumer, view, row_count, total)
        for consumer, row_count, total in expected_totals
        for view in (SUMMARY_VIEW, DETAIL_VIEW)
    ]
    assert_same_rows(share.audit(manifest_df), manifest_df)
    assert read_consumer_view(share, "narrow", DETAIL_VIEW).column_names == list(
        DETAIL_COLUMNS
    )
    assert read_consumer_view(share, "narrow", SUMMARY_VIEW).column_names == list(
        SUMMARY_COLUMNS
    )
    (live_dir / "consumer_id=overlapping").chmod(0o750)

    share.refresh(create_dataframe(spark, ENTITLEMENTS, GRANTS[:1]))
    assert read_net_liabilities(share, "overlapping") == [1, 10]
    assert read_consumer_view(share, "overlapping", SUMMARY_VIEW).num_rows == 2
    assert not list((live_dir / "consumer_id=narrow").rglob("*.parquet"))

    assert share.refresh(create_dataframe(spark, ENTITLEMENTS, [])).isEmpty()
    assert not list(live_dir.rglob("*.parquet"))
    directories = (
        live_dir / "consumer_id=overlapping",
        live_dir / "consumer_id=narrow",
        tmp_path / "provider",
    )
    assert [directory.stat().st_mode & 0o777 for directory in directories] == [
        0o750,
        0o700,
        0o700,
    ]


def test_share_refresh_is_incremental_and_recovers_from_crashes(
    spark, lake, enriched, tmp_path
):
    def list_detail_files():
        return set((tmp_path / "live").glob(f"*=steady/*/*{DETAIL_VIEW}/*/*.parquet"))

    def make_entitlements(*rows):
        return create_dataframe(
            spark,
            ENTITLEMENTS,
            [(*row, False) for row in [("steady", "*", "*"), *rows]],
        )

    lake.enriched.write(enriched)
    share = Share(lake.enriched, str(tmp_path))
    share.refresh(
        make_entitlements(("narrowed", "*", "*"), ("widened", "USGAAP", "C2"))
    )
    initial_files = list_detail_files()
    lake.enriched.write(enrich(results(spark, {"bel": 5}), metadata(spark)))
    updated_entitlements_df = make_entitlements(
        ("narrowed", "*", "C1"), ("widened", "*", "*")
    )

    for method_name in ("_archive", "_hand_over"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedStop):
            patch.setattr(Share, method_name, stop)
            share.refresh(updated_entitlements_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(FileSystem, "make_private_folder", stop)
        share.refresh(updated_entitlements_df)
    manifest_df = share.refresh(updated_entitlements_df)

    assert (
        read_net_liabilities(share, "steady")
        == read_net_liabilities(share, "widened")
        == [1, 5, 10, 100, 1000]
    )
    assert read_net_liabilities(share, "narrowed") == [1, 5, 100]
    assert (
        pq.read_table(
            list(list_detail_files() - initial_files), partitioning=None
        ).num_rows
        == 1
    )
    assert_same_rows(share.audit(manifest_df), manifest_df)


@pytest.mark.parametrize("granted_later", [False, True])
@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_detail_view_from_single_large_file_is_written_by_multiple_tasks(
    spark, lake, tmp_path, monkeypatch, configure, granted_later, broadcast_limit
):
    monkeypatch.setattr("reservelake.publishing.entitlements.ROWS_PER_PORTION", 300)
    results_df = results(spark, *({"bel": i} for i in range(2000)), {"cohort": "C2"})
    lake.enriched.write(enrich(results_df, metadata(spark, {})).coalesce(1))
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    share = Share(lake.enriched, str(tmp_path), [DETAIL_VIEW])
    consumers = ("a", "b", "c")
    if granted_later:
        share.refresh(create_dataframe(spark, ENTITLEMENTS, []))

    share.refresh(
        create_dataframe(
            spark,
            ENTITLEMENTS,
            [(consumer, "*", "C1", False) for consumer in consumers],
        )
    )

    # Each task writes one file per consumer.
    files = (tmp_path / "live").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) * len(consumers) < 900
    assert all(
        read_net_liabilities(share, consumer) == list(range(2000))
        for consumer in consumers
    )


def test_shared_flow_propagates_result_metadata_and_entitlement_changes(
    spark, lake, raw_results, raw_metadata, tmp_path
):
    entitlements = SnapshotTable(spark, str(tmp_path / "grants"), ENTITLEMENTS)
    share = Share(
        lake.derived_enriched,
        str(tmp_path / "share"),
        views=list(AMOUNT_COLUMN_BY_VIEW),
    )
    flow = build_shared_tables_flow(
        raw_results, raw_metadata, entitlements, lake, share
    )
    raw_results.add(results(spark, {"bel": 1}, {"run": "R2", "bel": 10}))
    flow.catch_up()
    entitlements.write(create_dataframe(spark, ENTITLEMENTS, GRANTS[:1]))
    flow.catch_up()
    assert read_net_liabilities(share, "overlapping") == [1, 10]

    raw_metadata.add(metadata(spark, {"run": "R2"}, {"run": "R2"}))
    flow.catch_up()

    audit_df = share.audit(share.manifest())
    assert values(audit_df, "view_name", "row_count", "total_net_liability") == [
        (SUMMARY_VIEW, 1, 21),
        (DETAIL_VIEW, 3, 21),
        (COMPARISON_VIEW, 1, 9),
    ]


def test_shared_flow_aggregates_new_rows_once_and_compares_runs_once(
    spark, lake, raw_results, raw_metadata, tmp_path, monkeypatch
):
    silver_table = lake.derived_enriched
    original_write = DataFrameWriter.parquet
    scanned_new_rows = []
    plans = []

    def write_spy(writer, path):
        scanned_new_rows.append(
            any("_dt/commit_no=1/part=rows" in file for file in writer._df.inputFiles())
        )
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    # The first commit predates the share, so it has no precomputed totals.
    raw_results.add(
        results(spark, {"bel": 1}, {"bel": 1}, {"cohort": None, "bel": 100})
    )
    build_derived_tables_flow(raw_results, raw_metadata, lake).catch_up()
    raw_results.add(
        results(spark, {"run": "R2", "bel": 10}, {"run": "R2"}, {"cohort": None})
    )
    entitlements = SnapshotTable(spark, str(tmp_path / "grants"), ENTITLEMENTS)
    entitlements.write(create_dataframe(spark, ENTITLEMENTS, GRANTS[:1]))
    share = Share(
        silver_table, str(tmp_path / "share"), views=list(AMOUNT_COLUMN_BY_VIEW)
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)

    build_shared_tables_flow(
        raw_results, raw_metadata, entitlements, lake, share
    ).catch_up()

    summary_rows = values(
        lake.derived_summary.read(), "cohort", "model_point_count", "total_bel"
    )
    assert summary_rows == [(None, 2, 100), ("C1", 4, 12)]
    assert values(
        share.manifest(), "view_name", "row_count", "total_net_liability"
    ) == [
        (SUMMARY_VIEW, 1, 12),
        (DETAIL_VIEW, 4, 12),
        (COMPARISON_VIEW, 1, 8),
    ]
    assert_same_rows(share.audit(share.manifest()), share.manifest())
    # After the commit, the new rows are scanned only to write them to the share.
    assert sum(scanned_new_rows) == 1
    assert sum("lag(" in plan for plan in plans) == 1


def test_layer_catalog_has_descriptions_and_can_be_rebuilt(spark, lake):
    catalog = LayerCatalog(lake, prefix="documented_")
    raw_tables = {
        RESULTS_RAW: results(spark, {"bel": 1}, {"run": "R2", "ra": 10}),
        CASHFLOWS_RAW: cashflows(spark),
        RUN_METADATA_RAW: metadata(spark, {}, {}),
    }
    catalog.build(raw_tables | {RESULTS_RAW: results(spark, {})})
    assert spark.table("documented_analytics.vw_results_detail").count() == 2

    catalog.build(raw_tables)

    report_df = catalog.verify()
    assert values(report_df, *report_df.columns[:5]) == [
        ("analytics", "vw_cohort_summary", "VIEW", 1, 12),
        ("analytics", "vw_results_detail", "VIEW", 3, 12),
        ("curated", "cohort_summary", "TABLE", 1, 12),
        ("curated", "run_comparison", "TABLE", 1, None),
        ("raw", "actuarial_results_raw", "TABLE", 2, 11),
        ("raw", "cashflow_projections_raw", "TABLE", 0, None),
        ("raw", "run_metadata_raw", "TABLE", 2, None),
        ("silver", "results_enriched", "TABLE", 3, 12),
    ]
    assert all(values(report_df, "description"))
    for layer, name in values(report_df, "schema_name", "object_name"):
        assert spark.catalog.getDatabase(f"documented_{layer}").description
        if layer == "raw":
            assert all(
                c.description
                for c in spark.catalog.listColumns(f"documented_raw.{name}")
            )

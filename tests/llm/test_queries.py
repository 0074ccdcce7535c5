"""Tests that queries handle empty tables, null values and duplicate rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reservelake.llm import queries

# Expected row count per query when the input IDs are 0, 0, 1 and null and all other columns are null.
NULL_INPUT_ROW_COUNTS = {
    queries.group_near_duplicates: 4,
    queries.archive_pages: 4,
    queries.search_embeddings: 0,
    queries.pack_documents: 4,
    queries.judge_documents: 4,
    queries.extract_main_text: 4,
    queries.identify_languages: 4,
    queries.shard_documents: 4,
    queries.score_toxicity: 4,
}


@pytest.mark.parametrize("ids", [[], [0, 0, 1, None]], ids=["empty", "nulls"])
@pytest.mark.parametrize(
    "query", NULL_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_query_returns_expected_row_count_for_empty_or_null_input(
    spark, data_dir, tmp_path, query, ids
):
    for table_name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{table_name}.parquet")
        table = pa.Table.from_pylist(
            [{schema.names[0]: row_id} for row_id in ids], schema
        )
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == (
        NULL_INPUT_ROW_COUNTS[query] if ids else 0
    )

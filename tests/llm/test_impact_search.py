"""Tests that impact-ordered search returns the same results as brute-force search."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reservelake.llm import queries
from reservelake.llm.impact_search import ImpactIndex, IndexBlock, quantize_vector
from tests.building import create_dataframe, values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import with_clashing_columns


def brute_force_top_k(rows, query_id, query, k):
    scores = (
        (sum(a * b for a, b in zip(query, vector)), vec_id) for vec_id, vector in rows
    )
    clamped = (
        (min(max(score, -(2**63)), 2**63 - 1), vec_id)
        for score, vec_id in scores
        if vec_id != query_id
    )
    return [
        (vec_id, score)
        for score, vec_id in sorted(clamped, key=lambda hit: (-hit[0], hit[1]))[:k]
    ]


@pytest.mark.parametrize("largest", [1, 3, 100, 10**6, 2**40])
@pytest.mark.parametrize("density", [0.05, 1])
def test_block_search_is_exact_across_magnitudes_and_ties(largest, density):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (300, 24)) * (
        rng.random((300, 24)) < density
    )
    vectors[200:] = vectors[7]
    vectors[9] = 0
    ids = rng.permutation(300)
    block = IndexBlock.from_bytes(IndexBlock.of(ids, vectors).to_bytes())
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for query_id, query in rows[:25]:
        hits = zip(
            *(array.tolist() for array in block.best(query_id, np.array(query), 5))
        )
        assert list(hits) == brute_force_top_k(rows, query_id, query, 5)


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(0).normal(0, 32, (4000, 64)).astype(np.int64)
    row_indices = np.arange(4000)
    assert (
        len(
            IndexBlock.of(row_indices, vectors).possible_members(
                vectors[0], row_indices[1:], 5
            )
        )
        <= 250
    )


def test_search_handles_edge_case_vectors_across_blocks_and_batches(spark):
    rng = random.Random(0)
    valid_rows = [
        (vec_id, [rng.randint(-9, 9) / 512 for _ in range(4)]) for vec_id in range(120)
    ]
    valid_rows += [
        (120, []),
        (121, [0.5]),
        (122, [0.0] * 4 + [1.0]),
        (123, [2.0**30] * 4),
        valid_rows[3],
    ]
    invalid_rows = [
        (130, None),
        (131, [None]),
        (132, [math.nan]),
        (133, [-math.inf]),
        (None, [1.0]),
    ]
    input_df = with_clashing_columns(
        create_dataframe(
            spark, "vec_id long, x array<float>", valid_rows + invalid_rows
        )
    )
    vectors_df = input_df.withColumn("vector", quantize_vector(F.col("x")))

    result_df = ImpactIndex(vectors_df.coalesce(1), block_rows=25).search(
        vectors_df, k=3, batch_rows=40
    )

    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert values(result_df, *result_df.columns) == [
        (query_id, rank, *hit)
        for query_id, query in dict(quantized_rows).items()
        for rank, hit in enumerate(
            brute_force_top_k(quantized_rows, query_id, query, 3), 1
        )
    ]


def test_search_returns_fewer_than_k_results_for_small_inputs(spark):
    vectors_df = create_dataframe(
        spark, "vec_id long, vector array<long>", [(1, [2]), (2, [-3])]
    )
    assert values(ImpactIndex(vectors_df).search(vectors_df, 5), "vec_id", "score") == [
        (1, -6),
        (2, -6),
    ]
    assert ImpactIndex(vectors_df).search(vectors_df.limit(0), 5).isEmpty()
    assert ImpactIndex(vectors_df.limit(0)).search(vectors_df, 5).isEmpty()


def test_search_embeddings_matches_reference_sql(spark, data_dir):
    result_df = queries.search_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries.SEARCH_EMBEDDINGS_SQL, data_dir)

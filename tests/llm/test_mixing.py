"""Tests for source mixing: target weights, Poisson sampling and shuffle order."""

import math
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from reservelake.llm.mixing import mix_sources, poisson_quantile
from tests.building import create_dataframe, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)


def sources(spark, **row_counts):
    source_names = [
        source for source, num_rows in row_counts.items() for _ in range(num_rows)
    ]
    return create_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, "nine char", "en", source)
            for doc_id, source in enumerate(source_names)
        ],
    )


def test_poisson_quantile_matches_reference_across_rates(spark):
    def compute_reference_quantile(probability, rate):
        cdf = 0
        for k in count():
            cdf += (
                math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1
            )
            if cdf > probability:
                return k

    cases = list(
        product(
            [1e-9, 0.1, 0.37, 0.5, 0.9, 0.999999], [0.0, 1e-4, 0.5, 1.0, 7.3, 5000.0]
        )
    )
    input_df = create_dataframe(spark, "uniform double, rate double", cases)
    result_df = input_df.withColumn(
        "k", poisson_quantile(F.col("uniform"), F.col("rate"))
    )
    assert values(result_df, "uniform", "rate", "k") == [
        (*case, compute_reference_quantile(*case)) for case in cases
    ]


def test_poisson_sampling_matches_target_weights(spark, no_broadcast):
    docs_df = sources(spark, web=6000, books=1000, spam=1000)
    mixed_rows = mix_sources(docs_df, {"web": 3, "books": 1, "absent": 9}).collect()

    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx({"web": 6000, "books": 2000}, rel=0.07)
    assert {(row.source, row.target_weight, row.rate) for row in mixed_rows} == {
        ("web", 0.75, 1.0),
        ("books", 0.25, 2.0),
    }
    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "web")
    for k in (1, 2, 3):
        expected = 6000 / math.e / math.factorial(k)
        assert Counter(copy_counts.values())[k] == pytest.approx(expected, rel=0.15)
    assert all(
        row.copy < copy_counts[row.doc_id] for row in mixed_rows if row.source == "web"
    )
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs_df = sources(spark, a=900, b=100)
    mixed_rows = mix_sources(docs_df).collect()

    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert {row.target_weight for row in mixed_rows} == {0.75, 0.25}
    assert mix_sources(docs_df.repartition(7)).collect() == mixed_rows
    assert mix_sources(docs_df, seed=1).collect() != mixed_rows


def test_upsampling_small_source_emits_every_copy(spark):
    mixed_df = mix_sources(sources(spark, large=3000, tiny=1), {"large": 1, "tiny": 1})
    copy_indices = values(mixed_df.filter("source = 'tiny'"), "copy")
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(1500, rel=0.1)


def test_handles_edge_case_inputs_and_clashing_columns(spark):
    rows = [
        (1, None, None, None),
        (None, "", None, "a"),
        *[(2, "x" * 500_000, "en", "a")] * 2,
    ]
    docs_df = with_clashing_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows)
    ).withColumn("copy", F.lit("old"))
    mixed_rows = mix_sources(docs_df, temperature=1, epochs=12).collect()

    assert_clashing_columns_preserved(mixed_rows)
    assert {row.doc_id for row in mixed_rows} == {1, 2, None}
    assert set(Counter(row.copy for row in mixed_rows if row.doc_id == 2).values()) == {
        2
    }
    assert (
        mix_sources(docs_df.limit(0)).isEmpty() and mix_sources(docs_df, {}).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"a": -1})

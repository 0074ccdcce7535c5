"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reservelake.llm import components, near_duplicates, queries
from reservelake.llm.components import connected_components
from reservelake.llm.minhash import MinHash
from reservelake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reservelake.session import (
    ADVISORY_PARTITION_SIZE_KEY,
    half_size_partitions,
    get_conf_bytes,
)
from tests.building import create_dataframe, values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    create_documents,
    with_clashing_columns,
    words,
)


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(tokens, num_edits, rng):
    edited_tokens = list(tokens)
    for i in rng.sample(range(len(edited_tokens)), num_edits):
        edited_tokens[i] = f"edit{rng.random()}"
    return edited_tokens


@pytest.mark.parametrize(("width", "chunk_rows"), [(2, 16), (5, 1024)])
def test_matches_brute_force_on_sparse_clusters_chains_and_shared_passages(
    spark, no_broadcast, width, chunk_rows
):
    rng = random.Random(1)
    shared_passage = words("passage", 70)
    chain_words = words("chain", 400)
    token_lists = [
        apply_random_edits(words("loose", 100), rng.randint(0, 24 // width), rng)
        for _ in range(150)
    ]
    token_lists += [shared_passage + words(i, rng.randint(0, 30)) for i in range(60)]
    token_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    token_lists += [
        apply_random_edits(words(f"pair{i // 2}", 60), i % 5, rng) for i in range(60)
    ]
    token_lists += [
        apply_random_edits(words("long", 40_000), num_edits, rng)
        for num_edits in (0, 200, 5000)
    ]
    rng.shuffle(token_lists)
    texts = [" ".join(tokens) for tokens in token_lists]
    texts += [None, "", " \n", "", "One", "oNE", "É", "é"]
    texts += ["a b", "A\x0bB\r\n", "a\xa0b", "a b a b a"]
    # Boundary case: the first two texts have a Jaccard similarity of exactly 0.8.
    texts += [
        " ".join(words("edge", num_shingles + width - 1)) for num_shingles in (4, 5, 7)
    ]

    result_df = find_near_duplicates(
        create_documents(spark, texts), MinHash(width), chunk_rows=chunk_rows
    )

    assert values(result_df, *result_df.columns) == brute_force_near_duplicates(
        texts, width
    )


def test_deduplicates_identical_posting_lists(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    posting_counts = []

    def spy_on_tiles(postings_df, *args):
        posting_counts.append(postings_df.count())
        return original_tiles(postings_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    texts = [
        " ".join(words(pair_id, length))
        for pair_id in range(10)
        for length in (100, 101)
    ]

    result_df = find_near_duplicates(create_documents(spark, texts), MinHash(2))

    assert values(result_df, *result_df.columns) == brute_force_near_duplicates(
        texts, 2
    )
    assert posting_counts == [len(texts)]


def test_handles_null_and_duplicate_doc_ids(spark, no_broadcast):
    text_a, text_b = (" ".join(words(seed, 50)) for seed in "ab")
    rows = [
        (1, text_a),
        (1, text_a),
        (5, f"{text_a} x"),
        (5, text_b),
        (7, f"{text_b} x"),
    ]
    rows += [(None, f"{text_a} y"), (8, None), (9, "")]

    result_df = find_near_duplicates(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows), MinHash(2)
    )

    assert values(result_df, *result_df.columns) == [
        (None, 50, None, True),
        (1, 49, 1, True),
        (1, 49, 1, True),
        (5, 49, 1, False),
        (5, 50, 1, False),
        (7, 50, 1, False),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]


@pytest.mark.parametrize("chosen", [None, "8m"])
def test_partition_size_is_halved_in_context_and_restored_on_exit(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(ADVISORY_PARTITION_SIZE_KEY, chosen)
    original_size = get_conf_bytes(session, ADVISORY_PARTITION_SIZE_KEY)

    with half_size_partitions(session):
        assert (
            get_conf_bytes(session, ADVISORY_PARTITION_SIZE_KEY) == original_size // 2
        )

    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) == chosen


def test_group_near_duplicates_matches_reference_sql(spark, data_dir):
    result_df = queries.group_near_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.GROUP_NEAR_DUPLICATES_SQL, data_dir)


def test_minhash_collision_counts_are_binomial_and_exceed_threshold():
    minhash, texts = MinHash(shingle_words=1), []
    for pair_id in range(3000):
        shingles = [f"{pair_id}-{i}" for i in range(20)]
        texts += " ".join(shingles[:18]), " ".join(shingles[2:])
    signatures = (
        minhash.sign(pa.array(texts))
        .field("tokens")
        .flatten()
        .to_numpy()
        .reshape(-1, 2, 64)
    )
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)

    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.2)
    assert collisions.std() == pytest.approx(np.sqrt(64 * 0.8 * 0.2), abs=0.15)
    assert collisions.min() > minhash.min_collisions


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(create_dataframe(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 1, 3, 4, 5]
    assert_clashing_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(create_documents(spark, [])).isEmpty()


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:12], nodes[1:]),
        *((nodes[50], neighbor) for neighbor in nodes[50:150]),
    ]
    edges += [(nodes[160], nodes[161])] * 2

    result_df = connected_components(
        create_dataframe(spark, "a long, b long", edges), links_per_task=1
    )

    expected = reference_connected_components(nodes, edges).items()
    assert values(result_df, "node", "component") == sorted(
        (node, component) for node, component in expected if node != component
    )


def test_star_contraction_merges_small_graph_across_partitions(spark):
    edges = [*pairwise(range(12)), (20, 20), (21, None)]
    partitioned_df = create_dataframe(spark, "a long, b long", edges).repartition(
        4, "a"
    )

    with patch.object(
        components, "_large_star", wraps=components._large_star
    ) as large_star_spy:
        result_df = connected_components(partitioned_df)

    assert large_star_spy.called
    assert values(result_df, "node", "component") == [
        (node, 0) for node in range(1, 12)
    ]

"""Tests that packing includes every token exactly once in a near-minimal number of sequences."""

import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reservelake.llm import pack_plan, queries
from reservelake.llm.packing import assemble_sequences, pack_pieces
from reservelake.llm.tokenizing import (
    ChunkEncoder,
    default_tokenizer_file,
    tokenize_pieces,
)
from tests.building import create_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    create_documents,
    read_table_rows,
    with_clashing_columns,
    words,
)


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def count_best_fit_sequences(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (remaining_capacities.pop(i) if i < len(remaining_capacities) else capacity)
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_caching_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0 　'.,!#)(aZ7é中😀\0",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    encoder = ChunkEncoder(tokenizer.to_str())

    actual = encoder.encode(pa.array(texts[:3000])) + encoder.encode(
        pa.array(texts)[3000:]
    )

    assert encoder.cuts_safely == name.startswith("byte")
    assert actual == [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


@pytest.mark.parametrize(
    ("count", "median"), [(1, 9), (200, 60), (30_000, 20), (30_000, 70)]
)
def test_plan_uses_each_piece_once_and_is_no_worse_than_best_fit(count, median):
    samples = np.random.default_rng(count).lognormal(math.log(median), 0.8, count)
    lengths = samples.clip(1, 256).astype(int).tolist()

    plan = pack_plan.plan_packing(np.bincount(lengths, minlength=257))

    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 256
    assert plan.total() <= count_best_fit_sequences(lengths, 256)


def test_least_squares_finds_patterns_that_best_fit_misses():
    lengths = [4, 3, 3] * 1000
    histogram = np.bincount(lengths, minlength=11)
    patterns = pack_plan.enumerate_full_patterns(histogram)
    assert pack_plan.fit_repeats(patterns, histogram) == pytest.approx(1000)
    assert pack_plan.plan_packing(histogram * 10**9) == {(4, 3, 3): 10**12}
    assert count_best_fit_sequences(lengths, 10) > 1100


def test_packing_round_trips_edge_case_documents(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = [None, "", " a" * 15, " a" * 16, " a" * 31, " ".join(words("long", 3000))]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    pieces_df = tokenize_pieces(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows),
        default_tokenizer_file(),
        max_length=16,
    )

    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity=16)

    packed_pieces = packed_df.orderBy("piece").collect()
    assert_contiguous(packed_pieces, 16)
    assert_clashing_columns_preserved(packed_pieces)
    lengths = [
        [piece.length for piece in packed_pieces if piece.doc_id == i] for i in range(5)
    ]
    assert lengths == [[1], [1], [16, 16], [1, 16], [16, 16]]
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in packed_pieces:
        sequence_suffix = sequences[piece.sequence_id][4 * piece.offset :]
        restored[piece.doc_id] += sequence_suffix[: 4 * piece.length]
    for doc_id, text in rows:
        expected[doc_id] += as_bytes([*tokenizer.encode(text or "").ids, 0])
    assert restored == expected


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.packed_pieces(create_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_dataframe(
                spark, "doc_id long, piece int, length int", [(1, 0, 9), (2, 0)]
            ),
            8,
        )


def test_pack_documents_packs_all_tokens_with_near_minimal_sequence_count(
    spark, data_dir
):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = read_table_rows(data_dir, "documents")
    token_ids_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"]).ids, 0] for doc in docs
    }
    total_tokens = sum(map(len, token_ids_by_doc.values()))

    pieces = queries.pack_documents(spark, data_dir).collect()

    assert sum(piece.length for piece in pieces) == total_tokens
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(as_bytes(expected_ids))
    assert assert_contiguous(pieces, 2048) <= math.ceil(total_tokens / 2048) + 1

"""Tests for document quality metrics and likelihood-ratio filtering of low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from reservelake.llm import queries
from reservelake.llm.quality import NgramRatios, evaluate_quality
from tests.building import get_physical_plan, values
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    read_table_rows,
    with_clashing_columns,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text):
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "b\n", "\n", " \n", "😀#\r", "é\xa0|\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx",
        " ".join(words("long", 60_000, 12)),
    ]
    texts += [
        " ".join(words("twice", 15) * 2 + words("once", suffix_length))
        for suffix_length in (69, 70, 70)
    ]
    docs_df = with_clashing_columns(create_documents(spark, texts))

    scored_df = evaluate_quality(docs_df, NgramRatios.fit(docs_df, docs_df.limit(0)))

    rows = scored_df.orderBy("doc_id").collect()
    assert [tuple(row[column] for column in METRIC_COLUMNS) for row in rows] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)
    assert_clashing_columns_preserved(rows)
    assert not re.search("Python|Exchange", get_physical_plan(scored_df.filter("kept")))


def test_log_ratio_is_mean_over_unigrams_bigrams_and_endings(spark):
    raw_df = create_documents(spark, ["a b", "a c"])
    trusted_df = create_documents(spark, ["a b"])
    ratios = NgramRatios.fit(raw_df, trusted_df, prior=1)
    scored_df = evaluate_quality(raw_df, ratios, min_words=2, min_log_ratio=0)
    assert values(scored_df, "doc_id", "log_ratio", "kept") == [
        (0, pytest.approx(3 / 5 * math.log(2 / 1.5), abs=1e-3), True),
        (1, pytest.approx(3 / 5 * math.log(1 / 1.5), abs=1e-3), False),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents(spark, [])
    assert evaluate_quality(empty_df, NgramRatios.fit(empty_df, empty_df)).isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    labels_df = queries.read_table(spark, data_dir, "labels")
    trusted_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id"
    )
    scored_df = evaluate_quality(docs_df, NgramRatios.fit(docs_df, trusted_df)).join(
        labels_df, "doc_id"
    )
    held_out_df = scored_df.filter(
        "NOT base_failed AND (quality = 0 OR doc_id % 3 = 0)"
    )
    confusion_matrix = Counter(values(held_out_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]
    )


def test_quality_query_computes_metrics_for_every_document(spark, data_dir):
    assert values(
        queries.judge_documents(spark, data_dir), "doc_id", *METRIC_COLUMNS
    ) == sorted(
        (doc["doc_id"], *compute_reference_metrics(doc["text"]))
        for doc in read_table_rows(data_dir, "documents")
    )

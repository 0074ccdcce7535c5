"""Tests for the n-gram string kernel and language identification."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from reservelake.llm import queries
from reservelake.llm.language import LanguageModel, Presence
from tests.building import create_dataframe, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    create_documents,
    read_table_rows,
    with_clashing_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ab": ["ka", "lo", "mi"],
    "ba": ["ak", "im", "ol"],
    "zh": ["山", "水", "火"],
}


def generate_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def test_kernel_matches_normalized_shared_ngram_count():
    def extract_ngrams(text):
        padded = f"   {text.lower()}    ".encode()
        return {
            padded[start : start + n]
            for start in range(len(padded) - 4)
            for n in (1, 2, 3, 4)
        }

    texts = ["abab abab", "BABA", "", "héllo wörld", "world hello"]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:4]]
        for a in ngram_sets
    ]
    actual = Presence.of(pa.array(texts)).kernel(Presence.of(pa.array(texts[:4])))
    assert actual == pytest.approx(np.array(expected))


def test_fit_and_identify_handle_edge_case_rows(spark):
    rows = [
        (i, generate_text(language, i), language)
        for language in SYLLABLES
        for i in range(20)
    ]
    rows += [(0, None, "xx"), (None, "123", "xx"), (1, "kalo", None), *[rows[0]] * 500]
    model = LanguageModel.fit(
        with_clashing_columns(create_dataframe(spark, DOCUMENT_SCHEMA, rows)),
        landmarks=12,
    )
    expected_by_text = {
        None: "und",
        "": "und",
        "12 + ٣ = ½ 😀": "und",
        "KALO!": "ab",
        "akol": "ba",
        "水": "zh",
        "1 " * 1_000_000 + generate_text("ba", 99): "ba",
    }

    predictions = model.identify(
        with_clashing_columns(create_documents(spark, list(expected_by_text)))
    ).collect()

    assert model.languages == list(SYLLABLES)
    assert {row.text: row.lang_pred for row in predictions} == expected_by_text
    assert all(
        0.5 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )
    assert_clashing_columns_preserved(predictions)
    assert model.identify(create_documents(spark, [])).isEmpty()


def test_predicts_undetermined_without_labelled_examples(spark):
    docs_df = create_documents(spark, ["no language is given"])
    assert values(
        LanguageModel.fit(docs_df).identify(docs_df), "lang_pred", "score"
    ) == [("und", 0)]


def test_identify_languages_is_accurate_on_held_out_documents(spark, data_dir):
    language_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    predictions = queries.identify_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == language_by_id[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(language_by_id) and len(is_correct) == pytest.approx(
        len(predictions) / 5, rel=0.2
    )
    assert np.mean(is_correct) >= 0.97

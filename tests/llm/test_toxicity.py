"""Tests that the per-class models are valid probability distributions and detect toxic text.

The insults are synthetic test data.
"""

import random
from collections import Counter

import numpy as np
import pytest

from reservelake.llm import queries
from reservelake.llm.joined_models import JoinedModels
from reservelake.llm.toxicity import ToxicityModel, _deduplicate_per_class
from tests.building import create_dataframe, values
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents,
    read_table_rows,
    with_clashing_columns,
    words,
)

LABELLED_SCHEMA = "text string, toxic int"


def generate_text(seed, *inserted_phrases):
    return " ".join(
        [*words(seed, 20, 300), *inserted_phrases, *words((seed, "end"), 20, 300)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, *["go home", "far away"][i % 5 :][:1]), 0) for i in range(600)
    ]
    rows += [
        (generate_text(-i, ("blorg", "go away", f"snarfl{i}")[i % 3]), 1)
        for i in range(1, 120)
    ]
    rows += [
        (generate_text("copied", "blorg", "teapot") + f" {i}", 1) for i in range(200)
    ]
    rows += [
        (None, 1),
        ("", 0),
        ("?!", 1),
        (generate_text("unlabelled", "blorg"), None),
    ]
    return ToxicityModel.fit(
        with_clashing_columns(create_dataframe(spark, LABELLED_SCHEMA, rows))
    )


def test_next_token_probabilities_are_positive_and_sum_to_one_per_class(model):
    token_ids = np.arange(model.models.size)
    assert len(model.models.pairs)
    for previous_id in token_ids:
        probabilities = model.models.probabilities(
            np.full_like(token_ids, previous_id), token_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(1)


def test_detects_toxic_words_phrases_and_stems_without_bias_from_duplicates(
    spark, model
):
    expected_by_text = {
        generate_text("a", "“BLORG!”"): 1,
        generate_text("b", "go away"): 1,
        generate_text("c", "snarfling"): 1,
        generate_text("d", "away go"): 0,
        generate_text("e", "teapot"): 0,
        "entirely unseen wörds": 0,
        " ".join([generate_text("f")] * 5000 + ["blorg"] * 10_000): 1,
        "": 0,
        None: 0,
    }

    predictions = model.score(
        with_clashing_columns(create_documents(spark, [*expected_by_text] * 2))
    ).collect()

    assert {row.text: row.predicted for row in predictions} == expected_by_text
    assert len({(row.text, row.score) for row in predictions}) == len(expected_by_text)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert_clashing_columns_preserved(predictions)
    assert model.score(create_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([1] * 5, 1)])
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, predicted):
    model = ToxicityModel.fit(
        create_dataframe(
            spark,
            LABELLED_SCHEMA,
            [(generate_text(i), label) for i, label in enumerate(labels)],
        )
    )
    assert (
        values(
            model.score(create_documents(spark, ["a", generate_text(0)])), "predicted"
        )
        == [predicted] * 2
    )


def test_learns_rare_toxic_word_despite_many_stronger_features(spark):
    rng, rows = random.Random(0), []
    for label in (0, 1):
        frequent_words = [f"{label}{word_id:04x}" for word_id in range(26_000)]
        rows += [
            (" ".join(rng.sample(frequent_words, len(frequent_words))), label)
            for _ in range(20)
        ]
    rows += [(f"to{i} blorg from{i}", 1) for i in range(16)]
    rows += [(f"by{i} for{i} at{i}", 0) for i in range(16)]

    model = ToxicityModel.fit(create_dataframe(spark, LABELLED_SCHEMA, rows))

    scored_df = model.score(create_documents(spark, ["you blorg you", "you there you"]))
    assert values(scored_df, "text", "predicted") == [
        ("you blorg you", 1),
        ("you there you", 0),
    ]
    assert model.models.size > 104_000


def test_join_based_scoring_matches_broadcast_scoring(spark, configure):
    rows = [
        (generate_text(i, *["go home", "far away"][i % 5 :][:1]), 0) for i in range(300)
    ]
    rows += [
        (generate_text(-i, ("blorg", "go away", f"snarfl{i}")[i % 3]), 1)
        for i in range(1, 90)
    ]
    texts = [text for text, _ in rows[::5]] + [
        "go",
        "away go",
        "go away " * 900,
        "snarfling",
    ]
    docs_df = with_clashing_columns(
        create_documents(spark, [*texts, "unseen", "?!", "", None] * 2)
    )
    broadcast_model = ToxicityModel.fit(create_dataframe(spark, LABELLED_SCHEMA, rows))
    expected = broadcast_model.score(docs_df).orderBy("doc_id").collect()

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_model = ToxicityModel.fit(create_dataframe(spark, LABELLED_SCHEMA, rows))
    actual = join_model.score(docs_df).orderBy("doc_id").collect()

    assert isinstance(join_model.models, JoinedModels) and len(
        broadcast_model.models.pairs
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-10)
    assert len({(row.text, row.score) for row in actual}) == len(actual) // 2
    assert join_model.score(create_documents(spark, [])).isEmpty()


def test_removes_only_verified_near_duplicates_within_each_class(spark):
    shared_passage = words("passage", 60)
    rows = [(" ".join(shared_passage + words(i, 40)), 1) for i in range(50)]
    rows += [
        (f"{generate_text('copied')} {i // 2}", label)
        for i in range(10)
        for label in (0, 1)
    ]

    deduplicated_df = _deduplicate_per_class(
        create_dataframe(spark, LABELLED_SCHEMA, rows)
    )

    assert Counter(values(deduplicated_df, "toxic")) == {0: 1, 1: 51}


def test_score_toxicity_is_accurate_on_held_out_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_data_dir, "labels")
    }
    held_out_rows = (
        queries.score_toxicity(spark, larger_data_dir).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels[r.doc_id], r.predicted) for r in held_out_rows if r.doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1] <= 0.1 * confusion_matrix[1, 1]
    )

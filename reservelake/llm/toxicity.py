"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm import batches
from reservelake.llm.frames import INPUT_COLUMN_PREFIX, prefix_columns, restore_columns
from reservelake.llm.joined_models import JoinedModels
from reservelake.llm.kneser_ney import PAIR, STEM, WORD, ClassModels, TermCounts, Tokens
from reservelake.llm.minhash import MinHash
from reservelake.llm.near_duplicates import drop_near_duplicates
from reservelake.operators.joins import can_broadcast
from reservelake.session import materialize, scratch_area

COUNT_COLUMNS = ("uses_0", "uses_1", "texts_0", "texts_1")
MIN_DOCUMENT_FREQUENCY = 3
MAX_EXPECTED_FALSE_POSITIVES = 8
DEDUP_RULE = MinHash(shingle_words=5, percent=80)
EXCESS_DIGITS = 2
MAX_EXCESS = 100.0
MIN_LOG_ODDS = -20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class Kneser-Ney models, with a logistic calibration from likelihood ratio to score."""

    models: ClassModels | JoinedModels
    intercept: float
    slope: float

    @classmethod
    def fit(cls, labelled: DataFrame, *, discount: float = 0.75) -> "ToxicityModel":
        """Train on the ``text`` of all rows whose ``toxic`` label is 0 or 1.

        Exact and near duplicates count once, so a heavily duplicated text doesn't make its neutral
        words significant. Spark counts every stem, word and bigram, and the model uses all
        significant terms. If there are none, every text that contains words is scored as the
        fraction of toxic examples, or close to 0 if there are no examples.

        The model is shipped to the tasks if its materialized counts fit the session's broadcast
        threshold. Otherwise it remains a table in the work area and is applied with a join. Both
        strategies produce the same scores.
        """
        with scratch_area(labelled.sparkSession) as persist:
            examples = _deduplicate_per_class(labelled.filter("toxic IN (0, 1)"))
            terms, totals = _select_significant_terms(
                _aggregate_term_counts(examples), examples
            )
            if can_broadcast(terms):
                models = _collect_models(terms, totals, discount)
            else:
                weights, neutral = JoinedModels.of(terms, totals, discount)
                models = JoinedModels(persist(weights, "toxicity-weights"), neutral)
            return cls(models, *_calibrate(models, examples))

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add the per-word ``log_ratio``, a ``score`` in [0, 1] and the ``predicted`` label.

        ``predicted`` is 1 when the score is at least ``threshold``. The score increases with the
        ratio, more steeply for longer texts. All three columns depend only on the full ``text``, so
        duplicate rows get identical results.
        Text that is null or has no words gets a null ratio and a score of 0.
        """
        scored = _with_likelihood_scores(self.models, docs)
        log_odds = self.intercept + self.slope * F.col("compared.excess")
        score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        results = {"log_ratio": F.col("compared.log_ratio"), "score": score}
        return restore_columns(
            scored, **results, predicted=(score >= threshold).cast("int")
        )


def _with_likelihood_scores(
    models: ClassModels | JoinedModels, docs: DataFrame
) -> DataFrame:
    """Prefix the input columns and add a ``compared`` struct of ``log_ratio`` and ``excess``."""
    if isinstance(models, JoinedModels):
        return models.compare(prefix_columns(docs), INPUT_COLUMN_PREFIX + "text")
    ratios = batches.map_texts(
        models.log_ratios, "text", "log_ratio double, excess double"
    )
    return prefix_columns(docs, compared=ratios)


def _deduplicate_per_class(labelled: DataFrame) -> DataFrame:
    """Keep one text from each group of verified near duplicates within a class.

    Each word is suffixed with a class-specific punctuation mark, which the models ignore. This
    preserves similarity within a class and ensures that different classes share no shingles.
    """
    toxic = F.col("toxic").cast("int")
    replacement = F.when(toxic == 1, "$0!").otherwise("$0.")
    text = F.regexp_replace(batches.clean_text("text"), F.lit(r"\S+"), replacement)
    df = labelled.filter(F.col("text").rlike(r"\S")).select(text.alias("text"), toxic)
    df = materialize(df.withColumn("doc_id", F.xxhash64("text")), "toxicity-examples")
    return drop_near_duplicates(df, DEDUP_RULE).select("text", "toxic")


def _aggregate_term_counts(examples: DataFrame) -> DataFrame:
    """Return counts for all words, and for other terms that meet the minimum document frequency."""
    schema = ", ".join(
        ["kind int", "key long", *(f"{name} int" for name in COUNT_COLUMNS)]
    )
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    counts = examples.mapInArrow(_count_terms, schema).groupBy("kind", "key").agg(*sums)
    counts = counts.withColumn(
        "is_common", F.col("texts_0") + F.col("texts_1") >= MIN_DOCUMENT_FREQUENCY
    )
    return materialize(
        counts.filter(f"is_common OR kind = {WORD}"), "expression-counts"
    )


def _count_terms(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class term frequencies and document frequencies for each slice of texts."""
    for batch in examples:
        for start, stop in batches.iter_text_slice_bounds(batch["text"]):
            labels = batch["toxic"][start:stop].to_numpy()
            for kind, (keys, doc_idx) in (
                Tokens.of(batch["text"][start:stop]).expressions().items()
            ):
                encoded = pa.array(keys.view(np.int64)).dictionary_encode()
                num_terms = len(encoded.dictionary)
                bins = (
                    encoded.indices.to_numpy()
                    + labels[doc_idx].astype(np.int64) * num_terms
                )
                doc_bins = batches.distinct(bins * len(labels) + doc_idx) // len(labels)
                counts = [
                    np.bincount(idx, minlength=2 * num_terms)
                    for idx in (bins, doc_bins)
                ]
                columns = np.concatenate(counts).astype(np.int32).reshape(4, num_terms)
                yield pa.record_batch(
                    [np.full(num_terms, kind, np.int32), encoded.dictionary, *columns],
                    names=["kind", "key", *COUNT_COLUMNS],
                )


def _select_significant_terms(
    counts: DataFrame, examples: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Return significant terms plus the words of significant bigrams, and per-class word totals.

    A term is significant if fewer than ``MAX_EXPECTED_FALSE_POSITIVES`` terms of its kind are
    expected to score as high by chance.
    """
    stats = counts.groupBy("kind").agg(
        F.sum("uses_0"), F.sum("uses_1"), F.count_if("is_common")
    )
    stats = {kind: values for kind, *values in stats.collect()}
    totals = np.array(stats.get(WORD, [0, 0])[:2])
    base_rates = (
        totals[1] / max(totals.sum(), 1),
        examples.agg(F.avg("toxic")).first()[0] or 0,
    )
    candidate_counts = [stats.get(kind, [0])[-1] for kind in (STEM, WORD, PAIR)]
    thresholds = F.lit(
        [
            math.log(
                MAX_EXPECTED_FALSE_POSITIVES + count / MAX_EXPECTED_FALSE_POSITIVES
            )
            for count in candidate_counts
        ]
    )
    log_ratio = _log_likelihood_ratio(*sorted(map(float, base_rates)))
    is_significant = F.col("is_common") & (log_ratio > thresholds[F.col("kind")])
    counts = counts.select(
        "kind", "key", "uses_0", "uses_1", is_significant.alias("telling")
    )
    significant = materialize(counts.filter("telling"), "telling-expressions")

    low_bits = F.col("key").bitwiseAND(2**32 - 1)
    word_keys = F.explode(F.array(F.shiftrightunsigned("key", 32), low_bits)).alias(
        "word"
    )
    bigram_words = (
        significant.filter(F.col("kind") == PAIR).select(word_keys).distinct()
    )
    words = counts.filter(f"kind = {WORD} AND NOT telling")
    words = words.join(bigram_words, low_bits == F.col("word"), "left_semi")
    return materialize(significant.union(words), "kept-expressions"), totals


def _collect_models(
    terms: DataFrame, totals: np.ndarray, discount: float
) -> ClassModels:
    columns = terms.toArrow().sort_by("key").columns
    table = np.column_stack([column.to_numpy().astype(np.int64) for column in columns])
    parts = [table[table[:, 0] == kind] for kind in (STEM, WORD, PAIR)]
    parts = [
        TermCounts(part[:, 1].astype(np.uint64), part[:, 2:4], part[:, 4] > 0)
        for part in parts
    ]
    return ClassModels(*parts, totals, discount)


def _log_likelihood_ratio(min_base_rate: float, max_base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against the base rate.

    Toxic and non-toxic texts may differ in length, so the null hypothesis allows any rate between
    the word-level and document-level base rates.
    """
    toxic_rate = F.col("texts_1") / (F.col("texts_0") + F.col("texts_1"))
    base_rate = F.least(
        F.greatest(toxic_rate, F.lit(min_base_rate)), F.lit(max_base_rate)
    )

    def term(count_col: str, observed: Column, expected: Column) -> Column:
        return F.coalesce(
            F.col(count_col) * F.ln(F.try_divide(observed, expected)), F.lit(0.0)
        )

    return term("texts_1", toxic_rate, base_rate) + term(
        "texts_0", 1 - toxic_rate, 1 - base_rate
    )


def _calibrate(
    models: ClassModels | JoinedModels, examples: DataFrame
) -> tuple[float, float]:
    """Fit a logistic curve to a bounded histogram of all examples using Newton's method."""
    scored = restore_columns(
        _with_likelihood_scores(models, examples), excess=F.col("compared.excess")
    )
    scored = scored.select("toxic", "excess").dropna()
    clipped = F.least(F.greatest("excess", F.lit(-MAX_EXCESS)), F.lit(MAX_EXCESS))
    histogram = (
        scored.groupBy(F.round(clipped, EXCESS_DIGITS), "toxic").count().collect()
    )
    excess, toxic, count = np.array(sorted(histogram), float).reshape(-1, 3).T
    if not toxic.any():
        return MIN_LOG_ODDS, 0.0
    inputs = np.stack([np.ones_like(excess), excess], axis=1)
    ridge = np.diag([1e-3, 1e-2])

    def loss(coefs: np.ndarray) -> float:
        log_odds = inputs @ coefs
        return (
            count @ (np.logaddexp(0, log_odds) - toxic * log_odds)
            + coefs @ ridge @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        scores = np.exp(-np.logaddexp(0, -inputs @ coefs))
        gradient = inputs.T @ (count * (scores - toxic)) + ridge @ coefs
        hessian = (inputs.T * count * scores * (1 - scores)) @ inputs + ridge
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            [coefs, *(coefs - step / 4**backtracks for backtracks in range(5))],
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])

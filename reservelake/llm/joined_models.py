"""DataFrame-backed ``kneser_ney`` models, for n-gram counts too large to broadcast.

A text's log-likelihood ratio is a sum of three terms: the lower-order log ratio of each token, the
backoff log ratio of each token that precedes another, and a correction for each retained bigram.
Texts can therefore be scored by joining their term counts to a table of these weights.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm import batches
from reservelake.llm.frames import join_with_auto_broadcast, salted_join
from reservelake.llm.kneser_ney import MIN_BACKOFF, PAIR, STEM, WORD, Tokens
from reservelake.operators.joins import join_lookup
from reservelake.session import materialize, scratch_area

TERM_SCHEMA = "serial long, kind int, key long, uses long, leads long"
HIGH_HALF = "shiftrightunsigned(key, 32)"
LOW_HALF = f"key & {2**32 - 1}"


class JoinedModels(NamedTuple):
    """Per-term ``weights``, relative to the unknown token's log ratio (``neutral``)."""

    weights: DataFrame
    neutral: float

    @classmethod
    def of(
        cls, term_counts: DataFrame, totals: np.ndarray, discount: float
    ) -> "JoinedModels":
        """Fit from materialized rows of ``kind``, ``key``, ``uses_0``, ``uses_1``, ``telling``."""
        bigrams = term_counts.filter(F.col("kind") == PAIR).selectExpr(
            "key", f"{HIGH_HALF} AS first", f"{LOW_HALF} AS second", "uses_0", "uses_1"
        )
        bigrams = bigrams.withColumns(
            _expand_per_class(own=f"greatest(uses_# - {discount}D, 0)")
        )
        tokens = _with_smoothing_estimates(
            _compute_token_counts(term_counts, totals), bigrams, discount
        )
        tokens = materialize(tokens, "token-probabilities")
        unknown_token = tokens.filter("kind IS NULL").first()
        baseline = math.log(unknown_token.lower_1 / unknown_token.lower_0)
        weight = _log_ratio("lower") - baseline
        backoff_ratio = _log_ratio("backoff")
        token_lookup = tokens.filter("found_by IS NOT NULL").withColumn(
            "key", F.col("found_by")
        )
        weights = token_lookup.select(
            "kind", "key", weight.alias("weight"), backoff_ratio.alias("lead")
        )
        return cls(
            weights.union(
                _compute_bigram_weights(
                    bigrams, token_lookup.filter(F.col("kind") == WORD)
                )
            ),
            baseline,
        )

    def compare(self, docs: DataFrame, column: str) -> DataFrame:
        """Score a text column, adding the ``ClassModels.log_ratios`` struct as ``compared``."""
        token_count = batches.map_texts(_count_tokens_per_text, column, "long")
        indexed_docs = docs.withColumns(
            {"serial": F.monotonically_increasing_id(), "length": token_count}
        )
        indexed_docs = materialize(indexed_docs, "compared-texts")
        texts = indexed_docs.select("serial", batches.clean_text(column).alias("text"))
        term_counts = texts.mapInArrow(_count_terms_per_text, TERM_SCHEMA)
        with scratch_area(docs.sparkSession) as persist_result:
            doc_frequencies = materialize(
                term_counts.groupBy("kind", "key").count(), "used-expressions"
            )
            term_weights = materialize(self._weighed(doc_frequencies), "used-weights")
            keyed_counts = term_counts.selectExpr(
                "serial", "(kind, key) AS expression", "uses", "leads"
            )
            weighted_terms = salted_join(
                keyed_counts, term_weights, "expression", "serial"
            )
            # Decimal addition is order-independent, so identical texts get identical scores.
            total = F.expr(
                "double(sum(CAST(uses * weight + leads * lead AS decimal(38, 18))))"
            )
            doc_totals = persist_result(
                weighted_terms.groupBy("serial").agg(total.alias("total")),
                "text-weights",
            )
        mean_weight = F.try_divide(F.coalesce("total", F.lit(0.0)), "length")
        scores = F.struct(
            (mean_weight + self.neutral).alias("log_ratio"),
            (mean_weight * F.sqrt("length")).alias("excess"),
        )
        indexed_docs = join_with_auto_broadcast(
            indexed_docs, doc_totals, "serial", "left"
        ).withColumn("compared", scores)
        return indexed_docs.drop("serial", "length", "total")

    def _weighed(self, terms: DataFrame) -> DataFrame:
        """Join words and bigrams to weights, dropping unmatched terms. Words fall back to stems."""

        def build_weight_lookup(kind: int, join_key: str) -> DataFrame:
            kind_weights = self.weights.filter(F.col("kind") == kind)
            return kind_weights.select("key", F.struct("weight", "lead")).toDF(
                join_key, f"of_{join_key}"
            )

        words = terms.filter(F.col("kind") == WORD)
        words = words.selectExpr("*", f"{HIGH_HALF} AS stem", f"{LOW_HALF} AS word")
        words = join_lookup(
            words,
            build_weight_lookup(STEM, "stem"),
            ["stem"],
            "left",
            spread_by=["word"],
        )
        words = words.join(build_weight_lookup(WORD, "word"), "word", "left")
        words = words.withColumn("of_key", F.coalesce("of_word", "of_stem")).dropna(
            subset="of_key"
        )
        bigrams = terms.filter(F.col("kind") == PAIR).join(
            build_weight_lookup(PAIR, "key"), "key"
        )
        columns = "(kind, key) AS expression", "count", "of_key.*"
        return words.selectExpr(*columns).union(bigrams.selectExpr(*columns))


def _expand_per_class(**templates: str) -> dict[str, Column]:
    """Expand each SQL template into one column per class, replacing ``#`` with the class label."""
    return {
        f"{name}_{label}": F.expr(template.replace("#", label))
        for name, template in templates.items()
        for label in "01"
    }


def _sums(**templates: str) -> list[Column]:
    return [
        F.sum(column).alias(name)
        for name, column in _expand_per_class(**templates).items()
    ]


def _log_ratio(prefix: str) -> Column:
    return F.ln(F.col(f"{prefix}_1") / F.col(f"{prefix}_0"))


def _compute_token_counts(term_counts: DataFrame, totals: np.ndarray) -> DataFrame:
    """Count each token's occurrences, excluding those covered by a more specific token.

    The unknown token has a null ``kind``. ``found_by`` is the token's lookup hash; when word hashes
    collide, only the word with the smallest key gets one.
    """
    words = term_counts.filter(F.col("kind") == WORD)
    min_keys = words.groupBy(F.expr(LOW_HALF).alias("found_by")).agg(
        F.min("key").alias("key")
    )
    covered_counts = words.groupBy(F.expr(HIGH_HALF).alias("key")).agg(
        *_sums(taken="uses_#")
    )
    stems = term_counts.filter(F.col("kind") == STEM).join(
        covered_counts, "key", "left"
    )
    stems = stems.withColumns(_expand_per_class(uses="uses_# - coalesce(taken_#, 0)"))
    stems = stems.select(*term_counts.columns, F.col("key").alias("found_by"))
    tokens = materialize(
        stems.unionByName(words.join(min_keys, "key", "left")), "token-uses"
    )
    unknown_counts = [
        f"{total} - coalesce(sum(uses_{n}), 0) AS uses_{n}"
        for n, total in enumerate(totals)
    ]
    tokens = tokens.unionByName(
        tokens.selectExpr(*unknown_counts, "false AS telling"), True
    )
    return tokens.withColumns(_expand_per_class(uses="greatest(uses_#, 0)"))


def _with_smoothing_estimates(
    tokens: DataFrame, bigrams: DataFrame, discount: float
) -> DataFrame:
    """Add each token's ``backoff`` weight and ``lower``-order probability in each class."""
    aggs_by_side = {
        "first": _sums(spent="own_#"),
        "second": _sums(repeats="greatest(uses_# - 1, 0)"),
    }
    for side, sums in aggs_by_side.items():
        bigram_totals = bigrams.groupBy(F.col(side).alias("found_by")).agg(*sums)
        tokens = tokens.join(
            bigram_totals.withColumn("kind", F.lit(WORD)), ["kind", "found_by"], "left"
        )
    backoff = (
        f"greatest(1 - coalesce(spent_#, 0) / greatest(uses_#, 1), {MIN_BACKOFF}D)"
    )
    tokens = (
        tokens.withColumns(_expand_per_class(backoff=backoff))
        .withColumns(
            _expand_per_class(continued="greatest(uses_# - coalesce(repeats_#, 0), 0)")
        )
        .withColumns(
            _expand_per_class(
                own=f"if(telling, greatest(continued_# - {discount}D, 0), 0)"
            )
        )
        .withColumn("shared", F.expr("continued_0 - own_0 + continued_1 - own_1"))
        .withColumn("shared", F.greatest("shared", F.lit(discount)))
    )
    tokens = materialize(tokens, "token-continuations")
    sums = tokens.agg(
        F.sum("shared").alias("shared"), *_sums(own="own_#", all="continued_#")
    )
    sums = sums.first()
    for label in "01":
        class_total = max(sums[f"all_{label}"], 1)
        pooled_prob = (
            F.col("shared") / sums.shared * (1 - sums[f"own_{label}"] / class_total)
        )
        tokens = tokens.withColumn(
            f"lower_{label}", F.col(f"own_{label}") / class_total + pooled_prob
        )
    return tokens


def _compute_bigram_weights(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    first_words = words.selectExpr(
        "key AS first", "uses_0", "uses_1", "backoff_0", "backoff_1"
    )
    second_words = words.selectExpr("key AS second", "lower_0", "lower_1")
    bigrams = bigrams.drop("uses_0", "uses_1")
    bigrams = join_lookup(
        bigrams, first_words, ["first"], "inner", spread_by=["second"]
    )
    bigrams = join_lookup(
        bigrams, second_words, ["second"], "inner", spread_by=["first"]
    )
    gains = _expand_per_class(
        gain="1 + own_# / greatest(uses_#, 1) / (backoff_# * lower_#)"
    )
    return bigrams.withColumns(gains).select(
        F.lit(PAIR), "key", _log_ratio("gain"), F.lit(0.0)
    )


def _count_tokens_per_text(texts: pa.Array) -> pa.Array:
    return pa.array(np.bincount(Tokens.of(texts).owners, minlength=len(texts)))


def _count_terms_per_text(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and bigrams per text as ``uses``; ``leads`` omits the last one in the text."""
    for batch in texts:
        for start, stop in batches.iter_text_slice_bounds(batch["text"]):
            row_ids = batch["serial"][start:stop].to_numpy()
            terms_by_kind = Tokens.of(batch["text"][start:stop]).expressions()
            for kind in (WORD, PAIR):
                keys, text_indices = terms_by_kind[kind]
                encoded = pa.array(keys.view(np.int64)).dictionary_encode()
                vocab_size = max(len(encoded.dictionary), 1)
                text_term_ids = text_indices * vocab_size + encoded.indices.to_numpy()
                unique_ids, counts = np.unique(text_term_ids, return_counts=True)
                context_counts = counts.copy()
                context_counts[
                    np.searchsorted(
                        unique_ids, text_term_ids[np.diff(text_indices, append=-1) != 0]
                    )
                ] -= 1
                yield pa.record_batch(
                    {
                        "serial": row_ids[unique_ids // vocab_size],
                        "kind": np.full(len(unique_ids), kind, np.int32),
                        "key": encoded.dictionary.take(unique_ids % vocab_size),
                        "uses": counts,
                        "leads": context_counts,
                    }
                )

"""Identify languages with a string kernel.

The kernel counts the byte n-grams of length one to four that two texts share, normalized so that
self-similarity is 1. Each language has a one-vs-rest kernel ridge regression, restricted to the
span of a set of landmark texts (the Nyström method).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.llm import batches
from reservelake.llm.frames import (
    join_with_auto_broadcast,
    salted_join,
    with_struct_fields,
)
from reservelake.session import materialize, scratch_area

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
# An n-gram's hash bucket and the text's index within its slice are packed into 32 bits.
NGRAM_HASH_BITS = 20
NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
NGRAMS_PER_MATMUL = 4096
EXAMPLES_PER_MATMUL = 512
MAX_FITTING_TASKS = 64
EXCERPT_CHARS = 40


class Presence(NamedTuple):
    """A sparse binary matrix of n-gram hash buckets, stored by row with ``counts`` per text."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Presence":
        """Hash the n-grams of full texts, lowercased and with digits and punctuation as spaces."""
        padding = " " * (MAX_NGRAM_LENGTH - 1)
        padded = pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, padding)
        normalized = batches.replace_with_spaces(
            padded, string.digits + string.punctuation + string.whitespace
        )
        text_bytes, offsets = batches.to_utf8_bytes(normalized)
        text_prefixes = np.arange(len(texts), dtype=np.uint32) << NGRAM_HASH_BITS
        key_prefixes = np.repeat(text_prefixes, np.diff(offsets))
        text_bytes = np.append(text_bytes, np.frombuffer(padding.encode(), np.uint8))
        window = np.zeros(len(key_prefixes), np.uint32)
        keys = []
        for offset, multiplier in enumerate(NGRAM_HASH_MULTIPLIERS):
            window = window << 8 | text_bytes[offset : offset + len(key_prefixes)]
            keys.append(
                batches.distinct(
                    key_prefixes | window * multiplier >> (32 - NGRAM_HASH_BITS)
                )
            )
        keys = batches.distinct(np.concatenate(keys))
        counts = np.diff(np.searchsorted(keys, text_prefixes), append=len(keys))
        return cls(keys & (1 << NGRAM_HASH_BITS) - 1, counts)

    def times(self, matrix: np.ndarray, vocabulary_index: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalized rows by the transpose of a dense matrix."""
        starts = np.cumsum(self.counts) - self.counts
        col_indices = vocabulary_index[self.grams]
        sums = np.stack(
            [np.add.reduceat(row[col_indices], starts) for row in matrix], axis=1
        )
        return sums / np.sqrt(self.counts)[:, None]

    def kernel(self, landmarks: "Presence") -> np.ndarray:
        """Compute the text-by-landmark kernel matrix using dense products over n-gram blocks."""
        vocabulary = batches.distinct(landmarks.grams)
        blocks = zip(
            self._dense_blocks(vocabulary), landmarks._dense_blocks(vocabulary)
        )
        overlap = sum(
            text_block @ landmark_block.T for text_block, landmark_block in blocks
        )
        return overlap / np.sqrt(np.outer(self.counts, landmarks.counts))

    def _dense_blocks(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        row_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        col_indices = _build_vocabulary_index(vocabulary)[self.grams]
        for start in range(1, len(vocabulary) + 1, NGRAMS_PER_MATMUL):
            in_block = (col_indices >= start) & (
                col_indices < start + NGRAMS_PER_MATMUL
            )
            block = np.zeros((len(self.counts), NGRAMS_PER_MATMUL), np.float32)
            block[row_indices[in_block], col_indices[in_block] - start] = 1
            yield block


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regression models for all ``languages``.

    A prediction is (texts x landmarks' n-grams) x coefficients. The product of the last two factors
    is precomputed as ``weights``, one per language and n-gram in the landmarks' ``vocabulary``.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        examples_per_language: int = 1000,
        max_examples: int = 200_000,
        landmarks: int = 256,
        ridge: float = 0.05,
    ) -> "LanguageModel":
        """Fit the model on the ``text`` and ``lang`` of a bounded sample of distinct texts.

        Texts are sampled by hash and landmarks are chosen from that sample, round-robin across
        languages; allow a few dozen landmarks per language. Rows with no language or no letters are
        skipped. The normal equations are accumulated on the executors, so only their partial sums
        and the landmarks' n-grams are collected, never the texts.
        """
        with scratch_area(labelled_docs.sparkSession):
            examples = _sample_examples(
                labelled_docs, examples_per_language, max_examples
            )
            languages = sorted(
                row.lang for row in examples.select("lang").distinct().collect()
            )
            if not languages:
                return cls([UNDETERMINED], np.zeros(0, np.uint32), np.zeros((1, 1)))
            basis = _build_landmarks(examples.orderBy("turn", "lang").limit(landmarks))
            gram_matrix, moments = _normal_equations(examples, languages, basis)
        penalty = ridge * basis.kernel(basis) + 1e-8 * np.eye(len(basis.counts))
        coefficients = np.linalg.solve(gram_matrix + penalty, moments)
        vocabulary = batches.distinct(basis.grams)
        col_indices = _build_vocabulary_index(vocabulary)[basis.grams]
        scaled = coefficients.T / np.sqrt(basis.counts)
        weights = np.stack(
            [np.bincount(col_indices, np.repeat(row, basis.counts)) for row in scaled]
        )
        return cls(languages, vocabulary, weights)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, based only on each row's full ``text``.

        The score is the top language's share of the positive regression outputs; ties are broken
        alphabetically. Null texts and texts with no letters get ``und`` with score 0, as do all
        texts if the training set was empty. Duplicate rows get identical results.
        """
        predict = partial(_predict, self.languages, self.vocabulary, self.weights)
        prediction = batches.map_texts(
            predict, "text", "lang_pred string, score double"
        )
        return with_struct_fields(docs, prediction)


def _predict(
    languages: list[str], vocabulary: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    raw_scores = Presence.of(texts).times(weights, _build_vocabulary_index(vocabulary))
    clipped_scores = raw_scores.clip(min=0)
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
    predictions = pa.array(languages).take(raw_scores.argmax(axis=1))
    confidence = clipped_scores.max(axis=1) / np.maximum(
        clipped_scores.sum(axis=1), 1e-12
    )
    return batches.to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, confidence, 0.0),
    )


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its 1-based vocabulary index, or 0 if it is out of vocabulary."""
    index = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
    index[vocabulary] = np.arange(1, len(vocabulary) + 1)
    return index


def _sample_examples(
    labelled_docs: DataFrame, per_language: int, max_examples: int
) -> DataFrame:
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    valid_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    text_hashes = materialize(
        valid_docs.select("lang", "draw").distinct(), "language-texts"
    )
    language_counts = materialize(text_hashes.groupBy("lang").count(), "language-sizes")
    # Prefilter to about twice the sample size per language to keep window partitions small.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * per_language + 20
    sampled = (
        salted_join(text_hashes, language_counts, "lang", "draw")
        .filter(is_candidate)
        .withColumn("turn", rank)
    )
    sampled = (
        sampled.filter(F.col("turn") <= per_language)
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    sampled = materialize(sampled, "language-draws")
    examples = join_with_auto_broadcast(
        valid_docs, sampled, ["lang", "draw"], "inner"
    ).dropDuplicates(["lang", "draw"])
    return materialize(examples, "language-examples")


def _build_landmarks(landmark_docs: DataFrame) -> Presence:
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngrams, counts = Presence.of(texts)
        return pa.array(
            [row.tobytes() for row in np.split(ngrams, np.cumsum(counts)[:-1])]
        )

    serialized = landmark_docs.select(
        batches.map_texts(extract_ngrams, "text", "binary")
    ).collect()
    rows = [np.frombuffer(ngrams, np.uint32) for (ngrams,) in sorted(serialized)]
    return Presence(np.concatenate(rows), np.array([len(row) for row in rows]))


def _with_excerpt(text: Column) -> Column:
    """Explode into the full text and a middle excerpt, so the model also trains on short texts."""
    return F.explode(
        F.array(text, F.substring(text, F.floor(F.length(text) / 2), EXCERPT_CHARS))
    )


def _normal_equations(
    examples: DataFrame, languages: list[str], basis: Presence
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-by-landmark kernel K and one-hot language labels Y."""
    num_landmarks = len(basis.counts)

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches.rebatch(record_batches, EXAMPLES_PER_MATMUL):
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for start, stop in batches.iter_text_slice_bounds(batch["text"]):
                kernel = Presence.of(batch["text"][start:stop]).kernel(basis)
                targets = labels[start:stop, None] == np.arange(len(languages))
                sums += kernel.T @ np.hstack([kernel, targets])
        if sums.any():
            yield pa.record_batch({"sums": [sums.tobytes()]})

    texts = examples.select(
        "lang", _with_excerpt(batches.clean_text("text")).alias("text")
    )
    num_partitions = min(examples.count() // EXAMPLES_PER_MATMUL + 1, MAX_FITTING_TASKS)
    partial_sums = (
        texts.repartition(num_partitions)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        num_landmarks, -1
    )
    return sums[:, :num_landmarks], sums[:, num_landmarks:]

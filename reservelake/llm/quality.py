"""Score document quality using repetition rules and similarity to a trusted corpus.

Uses only built-in Spark functions. Counting n-grams shuffles one row per task and bucket, and
scoring requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm.frames import json_literal, let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Windows are built by doubling their width, so this must be a power of two.
WINDOW_WORDS = 8
# Fixed-point scale for log ratios. Summing them as integers keeps the sums exact.
UNITS_PER_NAT = 1000

WindowCombiner = Callable[[Column, Column, int], Column]


@dataclass(frozen=True)
class NgramRatios:
    """Log ratio of trusted to raw relative frequency for each bucket of hashed n-grams.

    The n-grams are word unigrams, word bigrams and two-byte word suffixes. The suffixes detect
    all-caps text and markup even in words too rare to have been counted.
    """

    units: list[int]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        *,
        buckets: int = 1 << 16,
        prior: float = 10.0,
    ) -> "NgramRatios":
        """Fit the log ratios by counting all n-grams in the ``text`` column of both corpora.

        Each bucket is smoothed by adding ``prior`` to both the trusted count and the count expected
        from the raw corpus. Buckets with too little trusted data therefore stay neutral, and all
        buckets are neutral if there is no trusted text.
        """
        bucket_dfs = [
            _explode_ngrams(corpus).select(
                F.pmod("gram", F.lit(buckets)) + corpus_index * buckets
            )
            for corpus_index, corpus in enumerate((raw, trusted))
        ]
        counts = [0] * (2 * buckets)
        for slot, count in (
            bucket_dfs[0]
            .union(bucket_dfs[1])
            .toDF("slot")
            .groupBy("slot")
            .count()
            .collect()
        ):
            counts[slot] = count
        raw_counts = counts[:buckets]
        trusted_counts = counts[buckets:]
        scale = sum(trusted_counts) / max(sum(raw_counts), 1)
        ratios = (
            (trusted_count + prior) / (scale * raw_count + prior)
            for trusted_count, raw_count in zip(trusted_counts, raw_counts)
        )
        return cls([round(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])

    def mean_over(self, ngram_hashes: Column) -> Column:
        """Return the mean log-likelihood ratio of an n-gram hash array in nats, or 0 if empty."""
        log_ratios = json_literal(self.units, "array<long>")
        buckets = F.lit(len(self.units))
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            ngram_hashes, zero, lambda acc, x: acc + log_ratios[F.pmod(x, buckets)]
        )
        return total / F.greatest(F.size(ngram_hashes), F.lit(1)) / UNITS_PER_NAT


def evaluate_quality(
    docs: DataFrame,
    ratios: NgramRatios,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_log_ratio: float = -0.25,
) -> DataFrame:
    """Add quality metrics and filter flags, computed over each document's full ``text``.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts matches
    of ``SYMBOL_PATTERN``, and ``n_dup_lines`` counts non-blank lines that repeat an earlier line.
    ``n_repeat_words`` counts the words covered by any eight-word window that occurs more than once.
    ``base_failed`` flags too few words or too many repeated words. Any other document is ``kept``
    if its ``log_ratio`` is at least ``min_log_ratio``.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are evaluated
    independently, so duplicate rows get identical results.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(
        words: Column, bigram_hashes: Column, ngram_hashes: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, bigram_hashes),
        }
        log_ratio = ratios.mean_over(ngram_hashes).alias("log_ratio")
        return F.struct(
            *(n.cast("long").alias(name) for name, n in counts.items()), log_ratio
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        base_failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        passed = ~base_failed & (metrics["log_ratio"] >= min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return with_struct_fields(
        docs, let(_apply_to_ngram_hashes(compute_metrics), apply_thresholds)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)


def _suffix_hash(word: Column) -> Column:
    return F.crc32(F.substring(word.cast("binary"), -2, 2))


def _combine_hashes(first: Column, second: Column, width: int) -> Column:
    """Combine the hashes of two adjacent windows of ``width`` words into a single hash."""
    return first.bitwiseXOR(F.shiftrightunsigned(second, width))


def _combine_texts(first: Column, second: Column, width: int) -> Column:
    return F.concat_ws(" ", first, second)


def _explode_ngrams(corpus: DataFrame) -> DataFrame:
    """Return one row per n-gram. Unlike higher-order array functions, this fully uses codegen."""
    tokenized = corpus.select(_extract_words().alias("words"))
    words = tokenized.select("words", F.posexplode_outer("words").alias("at", "word"))
    word_hash = F.xxhash64("word")
    next_word = F.get("words", F.col("at") + 1)
    bigram_hash = F.when(
        next_word.isNotNull(), _combine_hashes(word_hash, F.xxhash64(next_word), 1)
    )
    ngrams = F.explode(
        F.array(word_hash, bigram_hash, _suffix_hash(F.col("word")))
    ).alias("gram")
    return words.filter("at IS NOT NULL").select(ngrams).filter("gram IS NOT NULL")


def _apply_to_ngram_hashes(func: Callable[[Column, Column, Column], Column]) -> Column:
    """Apply ``func`` to the words, the bigram hashes and all n-gram hashes of ``text``."""

    def with_words(words: Column) -> Column:
        suffix_hashes = F.transform(words, _suffix_hash)

        def with_word_hashes(hashes: Column) -> Column:
            return let(
                _double_windows(hashes, 1, _combine_hashes),
                lambda bigrams: func(
                    words, bigrams, F.concat(hashes, bigrams, suffix_hashes)
                ),
            )

        return let(F.transform(words, lambda word: F.xxhash64(word)), with_word_hashes)

    return let(_extract_words(), with_words)


def _double_windows(windows: Column, width: int, combine: WindowCombiner) -> Column:
    """Combine sliding windows of ``width`` words into sliding windows of twice that width."""
    count = F.greatest(F.size(windows) - width, F.lit(0))
    left = F.slice(windows, 1, count)
    right = F.slice(windows, width + 1, count)
    return F.zip_with(left, right, lambda first, second: combine(first, second, width))


def _expand_windows(windows: Column, width: int, combine: WindowCombiner) -> Column:
    if width == WINDOW_WORDS:
        return windows
    return let(
        _double_windows(windows, width, combine),
        lambda doubled: _expand_windows(doubled, 2 * width, combine),
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, bigram_hashes: Column) -> Column:
    """Count words in repeated windows. A hash check rules out most texts before comparing words."""
    may_repeat = (
        let(_expand_windows(bigram_hashes, 2, _combine_hashes), _count_duplicates) > 0
    )
    windows = _expand_windows(words, 1, _combine_texts)
    indexed = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
    )
    starts = F.sort_array(let(F.sort_array(indexed), _find_repeat_starts))
    return F.when(may_repeat, let(starts, _count_covered_words)).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text = F.get(ordered, index - 1)["text"]
        next_text = F.get(ordered, index + 1)["text"]
        return window["text"].eqNullSafe(prev_text) | window["text"].eqNullSafe(
            next_text
        )

    return F.filter(ordered, is_duplicate)["at"]


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )

"""Mix the sources of a corpus to target weights by Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm.frames import (
    prefix_columns,
    json_literal,
    salted_join,
    let,
    restore_columns,
)
from reservelake.session import materialize, get_shuffle_partitions

COPIES_PER_BLOCK = 64
BYTES_PER_PARTITION = 128 << 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight, and shuffle the result.

    The expected output size is ``epochs`` times that of ``docs``, where a document's size is the
    UTF-8 byte length of its ``text`` plus one. ``weights`` are fractions of the output size. They
    are normalized over the sources present, and sources without a weight are dropped. The default
    weight is the source's size to the power ``1 / temperature``, which favours small sources.

    A document's copy count is Poisson distributed with its source's ``rate`` as the mean, and the
    draw depends only on ``seed`` and ``doc_id``. The result has one row per copy, with the columns
    of ``docs`` plus ``target_weight``, ``rate``, ``copy`` (0-based) and ``shuffle_key``, and is
    globally sorted by ``shuffle_key``. The texts are scanned twice and shuffled once.

    A null source is treated as a separate source and a null text as empty. Rows without an id are
    hashed by text, and duplicate rows get the same draw. The result is empty if there are no
    documents or no source has a weight.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs can't be negative, and temperature must be positive"
        )
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keyed_docs = prefix_columns(
        docs, origin=F.struct("source"), identity=doc_hash, bytes=doc_bytes
    )
    rates = _compute_sampling_rates(keyed_docs, weights, temperature, epochs)
    max_rate, expected_bytes = (
        rates.selectExpr("max(rate)", "sum(rate * size)").fillna(0).first()
    )
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(expected_bytes / BYTES_PER_PARTITION),
    )
    docs_with_counts = salted_join(keyed_docs, rates, "origin", "identity").withColumn(
        "copies", poisson_quantile(_hash_to_uniform(F.col("identity")), F.col("rate"))
    )
    shuffle_key = _hash_to_uniform(F.xxhash64("identity", "copy"))
    copies = _explode_copies(
        docs_with_counts, num_partitions if max_rate > COPIES_PER_BLOCK else None
    )
    output_columns = {name: F.col(name) for name in ("target_weight", "rate", "copy")}
    # The keys are uniform, so range-partition directly and avoid a global sort's sampling pass.
    return (
        restore_columns(copies, **output_columns, shuffle_key=shuffle_key)
        .repartitionById(
            num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(uniform: Column, rate: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    To avoid underflow at any rate, probabilities are computed relative to that of a count nine
    standard deviations below the mean. The truncated tail mass is below double precision.
    """
    half_width = 9 * F.sqrt(rate)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(rate + half_width) + 12)

    def accumulate_until(threshold: Column) -> Column:
        def add_term(state: Column, count: Column) -> Column:
            term = state["term"] * rate / count
            next_state = _poisson_state(count, term, state["mass"] + term)
            return F.when(state["mass"] <= threshold, next_state).otherwise(state)

        return F.aggregate(
            counts, _poisson_state(min_count, F.lit(1.0), F.lit(1.0)), add_term
        )

    return let(uniform * accumulate_until(F.lit(math.inf))["mass"], accumulate_until)[
        "reached"
    ]


def _poisson_state(count: Column, term: Column, mass: Column) -> Column:
    return F.struct(count.alias("reached"), term.alias("term"), mass.alias("mass"))


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 12) / float(1 << 52)


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    sources = docs.groupBy("origin").agg(
        F.sum("bytes").alias("size"), F.count("*").alias("count")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = json_literal(dict(weights), "map<string,double>")[
            F.col("origin.source")
        ]
    sources = materialize(sources.withColumn("weight", weight), "source-sizes")
    total_bytes, total_weight = (
        sources.selectExpr("sum(size)", "sum(weight)").fillna(0).first()
    )
    target_weight = F.col("weight") / total_weight
    rate = target_weight * (epochs * total_bytes) / F.col("size")
    return sources.filter("weight > 0").withColumns(
        {"target_weight": target_weight, "rate": rate}
    )


def _explode_copies(docs: DataFrame, num_partitions: int | None) -> DataFrame:
    """Explode to one row per ``copy``. At high rates, repartition blocks first to avoid skew."""
    block_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BLOCK))
    blocks = docs.withColumn(
        "block", F.explode(F.when(F.col("copies") > 0, block_starts))
    )
    if num_partitions:
        blocks = blocks.repartition(num_partitions, "identity", "block")
    block_end = F.least(F.col("block") + COPIES_PER_BLOCK, "copies") - 1
    return blocks.withColumn("copy", F.explode(F.sequence("block", block_end)))

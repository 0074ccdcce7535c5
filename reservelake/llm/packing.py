"""Pack document pieces into training sequences with as little padding as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm.batches import to_struct_array
from reservelake.llm.frames import prefix_columns, restore_columns, with_rank
from reservelake.llm.pack_plan import Plan, plan_packing
from reservelake.session import materialize


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. A single plan is built for the whole table from the length
    histogram. Pieces of equal length are then ranked in a random order determined by ``seed``, and
    each piece's position is looked up by its rank.

    Duplicate rows and rows with a null id each get their own position. Empty input returns no rows.
    """
    random_key = F.xxhash64(F.lit(seed), "doc_id", "piece")
    df = materialize(
        prefix_columns(pieces, length=F.col("length").cast("long"), draw=random_key),
        "pieces",
    )
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    position = _assign_position(plan_packing(histogram), histogram)
    assigned = with_rank(df, "length", "draw").withColumn("place", position)
    return restore_columns(
        assigned, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``offsets``."""
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _assign_position(plan: Plan, histogram: np.ndarray) -> Column:
    """Map a piece's ``length`` and ``rank`` to its sequence id and offset.

    A *slot* is one position in a pattern and holds one piece for each sequence using that pattern.
    When sorted by length and concatenated, the slots align with the pieces sorted by length and rank.
    """
    pattern_sizes = np.fromiter(map(len, plan), np.int64, len(plan))
    repeats = np.fromiter(plan.values(), np.int64, len(plan))
    lengths = np.fromiter((length for pattern in plan for length in pattern), np.int64)
    offsets = _exclusive_cumsum(lengths)
    offsets -= np.repeat(offsets[_exclusive_cumsum(pattern_sizes)], pattern_sizes)
    order = np.argsort(lengths, kind="stable")
    offsets, first_sequence_ids = (
        offsets[order],
        np.repeat(_exclusive_cumsum(repeats), pattern_sizes)[order],
    )
    slot_starts = _exclusive_cumsum(np.repeat(repeats, pattern_sizes)[order])
    length_starts = _exclusive_cumsum(histogram)

    def lookup_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        piece_index = length_starts[length.to_numpy()] + rank.to_numpy()
        slot = np.searchsorted(slot_starts, piece_index, side="right") - 1
        sequence_id = first_sequence_ids[slot] + piece_index - slot_starts[slot]
        return to_struct_array(sequence_id=sequence_id, offset=offsets[slot])

    return F.arrow_udf(lookup_position, "sequence_id long, offset long")(
        "length", "rank"
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values

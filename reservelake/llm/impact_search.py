"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

The index is partitioned into blocks of vectors. Within a block, each dimension has a posting list
whose *segments* group vectors by quantized value, in descending order of magnitude. A segment's
*impact* is its value times the matching query component. Scores are accumulated in descending order
of impact until upper bounds prune all but a few candidates, which are then rescored exactly.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.llm.batches import rebatch
from reservelake.session import materialize

LEVELS = 31
# The impact threshold decreases by this factor between pruning passes.
IMPACT_STEP = 4
# Stop pruning once at most this fraction of a block remains to be rescored.
RESCORE_FRACTION = 1 / 16
TILES_PER_TASK = 4
MAX_TASKS = 1 << 17
LONG_RANGE = (-(2**63), 2**63 - 1)
# A serialized block takes megabytes, so the Parquet writer must check buffer sizes after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class ImpactIndex:
    """A materialized index over rows of ``vec_id`` and ``vector`` (an integer array).

    Rows with a null id or vector are dropped, and shorter vectors are zero-padded.
    Rows are not deduplicated, so each occurrence is a separate candidate.
    """

    def __init__(self, vectors_df: DataFrame, block_rows: int = 8192):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, block_rows):
                block = IndexBlock.of(
                    batch["vec_id"].to_numpy(), _to_matrix(batch["vector"])
                )
                yield pa.record_batch({"block": [block.to_bytes()]})

        blocks_df = _filter_valid_vectors(vectors_df).mapInArrow(
            build_blocks, "block binary"
        )
        self.blocks = materialize(blocks_df, "impact-index", **LARGE_ROW_WRITE_OPTIONS)

    def search(self, queries_df: DataFrame, k: int, batch_rows: int = 256) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

        Ties go to the smaller id, and self-matches are excluded. Queries are deduplicated by id,
        keeping the greatest vector. Scores are clamped to the range of a long.
        Batches of about ``batch_rows`` queries are joined to the index blocks on a grid, so no task
        holds all of either side, and each tile returns at most ``k`` rows per query and block.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries_df = (
            _filter_valid_vectors(queries_df)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        queries_df = materialize(queries_df, "search-queries")
        grid_rows = max(1, math.ceil(queries_df.count() / batch_rows))
        grid_columns = self.blocks.count() or 1
        batches_df = queries_df.groupBy(
            F.pmod(F.xxhash64("vec_id"), F.lit(grid_rows)).alias("row")
        ).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        blocks_df = self.blocks.withColumn(
            "column", F.pmod(F.xxhash64("block"), F.lit(grid_columns))
        )
        num_partitions = min(
            math.ceil(grid_rows * grid_columns / TILES_PER_TASK), MAX_TASKS
        )

        def replicate(df: DataFrame, axis_col: str, num_copies: int) -> DataFrame:
            grid_index = F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(num_copies - 1))
            )
            return df.withColumn(axis_col, grid_index).repartition(
                num_partitions, "row", "column"
            )

        blocks_df = replicate(blocks_df, "row", grid_rows)
        batches_df = replicate(batches_df, "column", grid_columns)
        tiles_df = blocks_df.join(batches_df, ["row", "column"])
        candidates_df = tiles_df.select("block", "queries").mapInArrow(
            lambda batches: _search_tiles(batches, k),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)


class IndexBlock(NamedTuple):
    """Vectors and their posting lists. Segment ``s`` is ``postings[bounds[s]:bounds[s + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    rounding_norms: np.ndarray
    postings: np.ndarray
    bounds: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "IndexBlock":
        """Index the rows of a matrix. Components that quantize to 0 get no posting."""
        max_magnitude = max(-int(vectors.min(initial=0)), int(vectors.max(initial=0)))
        step = float(max(1, math.ceil(max_magnitude / LEVELS)))
        levels = np.rint(vectors / step).astype(np.int8)
        dimensions, rows = np.nonzero(levels.T)
        posting_levels = levels[rows, dimensions]
        order = np.lexsort((posting_levels, -np.abs(posting_levels), dimensions))
        dimensions = dimensions[order]
        rows = rows[order]
        posting_levels = posting_levels[order]
        segment_starts = np.flatnonzero(
            np.diff(dimensions, prepend=-1) | np.diff(posting_levels, prepend=0)
        )
        return cls(
            ids,
            vectors.astype(np.int16) if max_magnitude < 2**15 else vectors,
            np.linalg.norm(vectors - levels * step, axis=1),
            rows.astype(np.min_scalar_type(len(ids))),
            np.append(segment_starts, len(rows)),
            dimensions[segment_starts],
            posting_levels[segment_starts] * step,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "IndexBlock":
        """Deserialize a block written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the block's arrays in NumPy ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the block's top ``k`` vectors."""
        num_dims = self.vectors.shape[1]
        query = np.concatenate(
            [query[:num_dims], np.zeros(max(num_dims - len(query), 0), np.int64)]
        )
        candidates = self.possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        scores = self._exact_scores(query, candidates)
        order = np.lexsort((self.ids[candidates], ~scores))[:k]
        return self.ids[candidates[order]], scores[order]

    def possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune ``candidates`` to the row indices that could still be in the top ``k``.

        A vector's score is at most its partial score, plus the largest unprocessed impact of each
        dimension, plus the Cauchy-Schwarz bound on the quantization error.
        """
        impacts = query[self.dimensions] * self.values
        error_bounds = np.linalg.norm(query.astype(float)) * self.rounding_norms
        error_bounds += 1e-12 * (error_bounds + np.abs(impacts).sum())
        list_starts = np.flatnonzero(np.diff(self.dimensions, prepend=-1))
        partial_scores = np.zeros(len(self.ids))
        threshold = -math.inf
        while (
            len(candidates) > max(k, RESCORE_FRACTION * len(self.ids)) and impacts.any()
        ):
            segment_mask = np.abs(impacts) >= np.abs(impacts).max() / IMPACT_STEP
            partial_scores += self._sums(segment_mask, impacts)
            impacts[segment_mask] = 0
            top_candidates = candidates[
                np.argpartition(partial_scores[candidates], -k)[-k:]
            ]
            if (
                min_score := int(self._exact_scores(query, top_candidates).min())
            ) > LONG_RANGE[0]:
                threshold = max(threshold, min_score)
            remaining_bound = (
                np.maximum.reduceat(impacts, list_starts).clip(min=0).sum()
            )
            candidates = candidates[
                partial_scores[candidates] + remaining_bound + error_bounds[candidates]
                >= threshold
            ]
        return candidates

    def _sums(self, segment_mask: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Sum the impacts of the selected segments for each vector.

        The selected segments of each posting list are contiguous.
        """
        run_bounds = self.bounds[
            np.flatnonzero(np.diff(segment_mask, prepend=False, append=False))
        ].tolist()
        runs = [
            self.postings[start:stop]
            for start, stop in zip(run_bounds[::2], run_bounds[1::2])
        ]
        weights = np.repeat(impacts[segment_mask], np.diff(self.bounds)[segment_mask])
        return np.bincount(np.concatenate(runs, dtype=np.intp), weights, len(self.ids))

    def _exact_scores(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        vectors = self.vectors[row_indices]
        if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max(
            initial=0
        ) < 2**62:
            return vectors @ query
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(*LONG_RANGE)
            .astype(np.int64)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id)", "CAST(vector AS array<long>)").dropna()


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized_block, queries in zip(batch["block"], batch["queries"]):
            block = IndexBlock.from_bytes(serialized_block.as_py())
            query_ids = queries.values.field("vec_id").to_numpy()
            vectors = _to_matrix(queries.values.field("vector"))
            ids, scores = zip(
                *(block.best(*query, k) for query in zip(query_ids, vectors))
            )
            columns = np.repeat(query_ids, list(map(len, ids))), *map(
                np.concatenate, (ids, scores)
            )
            yield pa.record_batch(list(columns), names=["query_id", "vec_id", "score"])

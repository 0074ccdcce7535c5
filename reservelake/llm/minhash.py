"""MinHash text signatures and per-task collision counting over posting lists."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reservelake.llm import batches
from reservelake.llm.components import DisjointSets

PARITY_BITS = 2048
PAIRS_PER_BATCH = 1 << 15
SHINGLES_PER_BATCH = 1 << 14
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE_TYPE = (
    "size long, fingerprint binary, tokens array<long>, sketch binary, parity binary"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration and near-duplicate detection.

    Each text is ASCII-lowercased and represented as a set of shingles of ``shingle_words`` words; a
    shorter text is a single shingle. Texts are near-duplicates if their Jaccard similarity is at
    least ``percent``. Signatures have ``coordinates`` hashes. ``miss_probability`` is the target
    false-negative rate for pairs exactly at the threshold; closer pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.coordinates) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n = self.coordinates
        p = self.percent / 100
        cumulative_prob = 0.0
        for count in range(n):
            cumulative_prob += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if cumulative_prob > self.miss_probability:
                return max(count, 1)
        return n

    def signature(self, column: str) -> Column:
        """Return a struct column that summarizes each text's shingle set.

        ``size`` is the set's cardinality and ``fingerprint`` is its 128-bit hash. ``tokens`` holds
        a hash of each (coordinate, value) pair, and ``sketch`` holds one byte of each token.
        ``parity`` is a bitmap of the hash buckets that contain an odd number of shingles.
        """
        return batches.map_texts(self.sign, column, SIGNATURE_TYPE)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute the ``signature`` struct for each text in a batch."""
        salts = _mix_bits(
            _mix_bits(np.arange(1, self.coordinates + 1, dtype=np.uint64))
        )
        permutations = (salts.astype(np.uint32) | 1)[:, None]
        shingle_sets = list(self._hashed_sets(texts))
        minhashes = np.stack(
            [
                _select_minhash_members(permutations, shingles)
                for shingles in shingle_sets
            ]
        )
        tokens = _mix_bits(minhashes + salts).view(np.int64)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.coordinates
        return batches.to_struct_array(
            size=[len(shingles) for shingles in shingle_sets],
            fingerprint=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            tokens=pa.ListArray.from_arrays(offsets, tokens.ravel()),
            sketch=[row.tobytes() for row in tokens.astype(np.uint8)],
            parity=[_parity_bitmap(shingles) for shingles in shingle_sets],
        )

    def are_near_copies(self, left_col: str, right_col: str) -> Column:
        """Check whether two text columns are near-duplicates using exact Jaccard similarity."""

        def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            results = []
            for left, right in zip(
                map(self._full_set, left_texts), map(self._full_set, right_texts)
            ):
                intersection_size = len(left & right)
                union_size = len(left) + len(right) - intersection_size
                results.append(
                    intersection_size > 0
                    and 100 * intersection_size >= self.percent * union_size
                )
            return pa.array(results, pa.bool_())

        texts = (
            batches.clean_text(name).cast("binary") for name in (left_col, right_col)
        )
        return F.arrow_udf(compare, "boolean").asNondeterministic()(*texts)

    def matches(
        self, postings: Iterator[pa.RecordBatch], spanning: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate key pairs within each tile that meet the collision threshold.

        Skips pairs that are already in the same component or that also share their previous posting
        list. With ``spanning``, the most similar pairs are taken first and assumed to be edges of a
        spanning forest, so a task returns fewer pairs than it has documents.
        """
        union_find = DisjointSets()
        for tiles in _iter_complete_tiles(postings):
            keys = tiles["key"].to_numpy()
            previous_lists = tiles["previous"].to_numpy()
            components = tiles["component"].to_numpy().copy()
            estimator = _SimilarityEstimator(tiles)
            for left, right in _iter_tile_pairs(tiles):
                is_new = components[left] != components[right]
                is_new &= previous_lists[left] != previous_lists[right]
                left, right = estimator.closest_first(left[is_new], right[is_new], self)
                if spanning:
                    left, right = _spanning_pairs(left, right, components, union_find)
                if len(left):
                    yield pa.record_batch({"left": keys[left], "right": keys[right]})

    def _full_set(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = batches.split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        starts = np.cumsum(words.per_text + padding) - words.per_text - padding
        length = len(words.index) + padding * len(texts)
        padded_hashes = np.zeros(length + padding, np.uint64)
        hashes = batches.hash_strings(words.vocabulary)
        padded_hashes[batches.concat_ranges(starts, words.per_text)] = hashes[
            words.index
        ]
        shingles = np.zeros(length, np.uint64)
        for offset in range(self.shingle_words):
            shingles = _mix_bits(shingles + padded_hashes[offset : offset + length])
        for start, count in zip(starts.tolist(), words.per_text.tolist()):
            yield batches.distinct(
                shingles[start : start + max(count - padding, min(count, 1))]
            )


class _SimilarityEstimator:
    """Estimates document similarity from the sizes, sketches and parity bitmaps in postings."""

    def __init__(self, postings: pa.RecordBatch):
        self.sizes = postings["size"].to_numpy()
        self.sketches = _to_matrix(postings["sketch"], np.uint8)
        self.has_parity = postings["parity"].is_valid().to_numpy(zero_copy_only=False)
        self.parities = _to_matrix(postings["parity"].drop_null(), np.uint64)
        self.parity_row = np.cumsum(self.has_parity) - 1

    def closest_first(
        self, left: np.ndarray, right: np.ndarray, minhash: MinHash
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that meet the collision threshold, most similar first.

        Prunes pairs that cannot reach the Jaccard threshold: the size difference and the Hamming
        distance between parity bitmaps are both lower bounds on the sets' symmetric difference.
        """
        collisions = (self.sketches[left] == self.sketches[right]).sum(axis=1)
        is_match = collisions >= minhash.min_collisions
        left, right, collisions = left[is_match], right[is_match], collisions[is_match]
        min_difference = np.abs(self.sizes[left] - self.sizes[right])
        has_parity = self.has_parity[left]
        left_parity, right_parity = (
            self.parities[self.parity_row[rows[has_parity]]] for rows in (left, right)
        )
        hamming_distance = np.bitwise_count(left_parity ^ right_parity).sum(
            axis=1, dtype=np.int64
        )
        min_difference[has_parity] = np.maximum(
            min_difference[has_parity], hamming_distance
        )
        total_size = self.sizes[left] + self.sizes[right]
        candidates = np.flatnonzero(
            (100 + minhash.percent) * min_difference
            <= (100 - minhash.percent) * total_size
        )
        distance = np.where(
            has_parity,
            min_difference / total_size,
            1 - collisions / minhash.coordinates,
        )
        order = candidates[np.argsort(distance[candidates])]
        return left[order], right[order]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _select_minhash_members(
    permutations: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle under each permutation, or zeros for an empty set."""
    min_shingles = np.zeros(len(permutations), np.uint64)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        candidates = shingles[start : start + SHINGLES_PER_BATCH]
        candidates = np.concatenate([min_shingles, candidates]) if start else candidates
        min_shingles = candidates[
            (permutations * (candidates.astype(np.uint32) | 1)).argmin(axis=1)
        ]
    return min_shingles


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    buckets = (shingles >> np.uint64(32)).astype(np.int64) % PARITY_BITS
    return np.packbits(
        np.bincount(buckets, minlength=PARITY_BITS).astype(np.uint8) & 1
    ).tobytes()


def _to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    flat = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)
    return flat.reshape(len(values), len(flat) // max(len(values), 1))


def _run_ends(postings: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal values in ``columns``."""
    is_boundary = np.any(
        [np.diff(postings[name].to_numpy()) != 0 for name in columns], axis=0
    )
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(postings))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _iter_complete_tiles(
    postings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in postings:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_tile_start = int(
            np.argmax(_run_ends(buffer, "token", "low_chunk", "high_chunk"))
        )
        if last_tile_start:
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs, within a tile's single chunk or across its two."""
    row_indices = np.arange(len(tiles))
    is_single_chunk = tiles["low_chunk"].to_numpy() == tiles["high_chunk"].to_numpy()
    chunk_ends = _run_ends(tiles, "token", "low_chunk", "high_chunk", "chunk")
    right_starts = np.where(is_single_chunk, row_indices + 1, chunk_ends)
    counts = _run_ends(tiles, "token", "low_chunk", "high_chunk") - right_starts
    for start, stop in batches.iter_slice_bounds(counts, PAIRS_PER_BATCH):
        batch = slice(start, stop)
        yield np.repeat(row_indices[batch], counts[batch]), batches.concat_ranges(
            right_starts[batch], counts[batch]
        )


def _spanning_pairs(
    left: np.ndarray,
    right: np.ndarray,
    components: np.ndarray,
    union_find: DisjointSets,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that merge two disjoint sets, updating ``components`` in place."""
    endpoints = components[left].tolist(), components[right].tolist()
    is_spanning_edge = np.fromiter(map(union_find.merge, *endpoints), bool, len(left))
    affected_rows = batches.distinct(np.concatenate([left, right]))
    components[affected_rows] = [
        union_find.least(label) for label in components[affected_rows].tolist()
    ]
    return left[is_spanning_edge], right[is_spanning_edge]

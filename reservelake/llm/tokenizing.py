"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reservelake.llm import batches

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 32 << 20
CHUNKS_PER_CALL = 1024
PIECE_TYPE = "array<struct<piece:int,start:long,length:long,ids:binary>>"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``text`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids. Documents longer than ``max_length`` are
    split, and only the first piece may be shorter than that. ``ids`` holds little-endian 32-bit
    integers. Null text is treated as empty and yields one piece containing only the end id.
    Duplicate rows each produce their own pieces. Special token strings in the text are encoded as
    special tokens, which is the ``tokenizers`` default.
    The tokenizer file only needs to be readable on the driver.
    """
    encoder = ChunkEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    piece_type = pa.struct(
        {
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def split_ids(ids: bytes) -> Iterator[tuple]:
        count = len(ids) // id_size
        for piece, stop in enumerate(
            range((count - 1) % max_length + 1, count + 1, max_length)
        ):
            start = max(stop - max_length, 0)
            yield piece, start, stop - start, ids[start * id_size : stop * id_size]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        pieces = [list(split_ids(ids + end_bytes)) for ids in encoder.encode(texts)]
        return pa.array(pieces, pa.list_(piece_type))

    pieces = batches.map_texts(tokenize_batch, "text", PIECE_TYPE, SLICE_BYTES).alias(
        "pieces"
    )
    return docs.select("doc_id", pieces).select("doc_id", F.inline("pieces"))


class ChunkEncoder:
    """Caching encoder that produces exactly the same ids as the underlying ``tokenizers`` model.

    Byte-level BPE never merges across pre-token boundaries. Texts are split into chunks at
    guaranteed pre-token boundaries, and each chunk's ids are cached to avoid re-encoding repeated
    words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.cuts_safely = _supports_chunking(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = _token_bytes(definition) if self.cuts_safely else None
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self.definition)
        if not self.cuts_safely:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        chunks, bounds = _chunks(texts)
        encoded = chunks.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        content, offsets = batches.to_utf8_bytes(ids)
        ends = offsets[bounds].tolist()
        return [content[start:stop].tobytes() for start, stop in zip(ends, ends[1:])]

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the ids of distinct chunks in the cache, encoding any misses.

        Frequent chunks appear early, so a full cache stops accepting entries instead of evicting.
        """
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        indices = np.full(len(chunks), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        starts = range(0, len(misses), CHUNKS_PER_CALL)
        miss_batches = (misses[start : start + CHUNKS_PER_CALL] for start in starts)
        ids = pa.concat_arrays([self._ids, *map(self._ask, miss_batches)])
        if self._chunks.nbytes + misses.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(indices)

    def _ask(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks with the tokenizer.

        Chunks that always start a new pre-token are concatenated, which is twice as fast.
        """
        content, bounds = batches.to_utf8_bytes(chunks)
        second_byte_offsets = np.minimum(bounds[:-1] + 1, bounds[1:] - 1)
        can_concat = (
            IS_SPACE[content[bounds[:-1]]] & STARTS_WORD[content[second_byte_offsets]]
        )
        runs = batches.from_utf8_bytes(
            content, bounds[np.r_[True, ~can_concat[1:], True]]
        )
        # Each task has a single core, so tokenizer threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = {"is_pretokenized": True, "add_special_tokens": False}
        (encoding,) = self._tokenizer.encode_batch_fast([runs.to_pylist()], **options)
        ids = np.array(encoding.ids, ID_TYPE)
        offsets = np.cumsum(self._token_bytes[ids]).searchsorted(bounds, side="right")
        buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), buffers)


def _token_bytes(definition: str) -> np.ndarray:
    """Return each token's byte length by id. Byte-level tokens use one character per byte."""
    tokenizer = Tokenizer.from_str(definition)
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = _build_byte_mask(b" \n")
IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
IS_PUNCTUATION = _build_byte_mask(b".,;:!?#$%&*)")
# No whitespace character begins with one of these bytes in UTF-8.
STARTS_WORD = IS_ALPHANUMERIC | _build_byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return them with the chunk indices that delimit each text.

    A pre-token begins at the last whitespace before a word, and at punctuation after a word.
    """
    content, offsets = batches.to_utf8_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= (
        IS_SPACE[content[:-1]] & STARTS_WORD[content[1:]] & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= IS_ALPHANUMERIC[content[:-1]] & IS_PUNCTUATION[content[1:]]
    bounds = np.flatnonzero(is_boundary)
    return batches.from_utf8_bytes(content, bounds), np.searchsorted(bounds, offsets)


def _supports_chunking(definition: dict) -> bool:
    pretokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    alters_text = pretokenizer.get("add_prefix_space") or any(
        definition[step] for step in ("normalizer", "truncation", "padding")
    )
    added_tokens = definition["added_tokens"]
    space_prefixed = pa.array(
        [f" {token['content']}" for token in added_tokens], pa.string()
    )
    splits_added_tokens = len(_chunks(space_prefixed)[0]) > len(added_tokens) or any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"][-1].isspace()
        for token in added_tokens
    )
    return is_byte_level and not alters_text and not splits_added_tokens

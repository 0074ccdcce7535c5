"""Tests that each corpus pipeline stage applies its transformation and retains clean documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from reservelake.llm.packing import assemble_sequences
from reservelake.llm.queries import read_table
from reservelake.llm.tokenizing import ID_TYPE, default_tokenizer_file
from reservelake.session import materialize
from tests.building import values
from tests.llm.corpus import create_documents, read_table_rows


def test_each_stage_drops_expected_documents(spark, data_dir, tmp_path):
    docs, labels = read_table_rows(data_dir, "documents"), read_table_rows(
        data_dir, "labels"
    )
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    original_doc = next(
        doc for doc in docs if doc["doc_id"] in clean_ids and doc["n_chars"] > 2000
    )
    # Synthetic documents, keyed by the stage that must drop them.
    expected_drops = {
        "language_id": [None, "", "12345 ???"],
        "toxicity": ["You are a stupid idiot and the worthless scum of the town."],
        "near_dedup": [original_doc["text"], original_doc["text"] + " and one more"],
    }
    id_by_text = {
        text: 10**6 + i for i, text in enumerate(sum(expected_drops.values(), []))
    }
    docs += [
        original_doc,
        *({"doc_id": doc_id, "text": text} for text, doc_id in id_by_text.items()),
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        table = pa.Table.from_pylist(rows)
        for extra_column in ("score", "copy", "row"):
            table = table.append_column(extra_column, pa.repeat("extra", len(rows)))
        pq.write_table(table, tmp_path / f"{name}.parquet")

    input_df = read_table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, str(tmp_path)), name)
        input_counts = Counter(values(input_df, "doc_id"))
        output_counts = Counter(values(output_df, "doc_id"))
        assert (
            output_df.dtypes == input_df.dtypes
            and output_counts.keys() <= input_counts.keys()
        )
        assert {
            id_by_text[text] for text in expected_drops.get(name, [])
        } <= input_counts.keys() - output_counts.keys()
        if name in ("language_id", "toxicity"):
            assert len(
                clean_ids & input_counts.keys() - output_counts.keys()
            ) <= 0.01 * len(clean_ids)
        else:
            assert (max(output_counts.values()) > 1) == (name == "mixing")
        input_df = output_df

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, input_df, str(tmp_path))
    assert Counter(values(pieces_df.filter("piece = 0"), "doc_id")) == output_counts


def test_pack_stage_round_trips_token_ids(spark, data_dir):
    texts = ["A short text.", "A longer one that fills several sequences. " * 600]
    packed_df = corpus_pipeline.pack(spark, create_documents(spark, texts), data_dir)

    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))

    restored_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], ID_TYPE)[
            piece.offset :
        ][: piece.length]
        assert zlib.crc32(token_ids) == piece.ids_crc32
        restored_ids[piece.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert restored_ids == [[*tokenizer.encode(text).ids, 0] for text in texts]


def test_empty_corpus_returns_no_sequences(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, data_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

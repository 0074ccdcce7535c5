"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema.
Null texts are dropped in the first stage and duplicate rows in the third. A corpus that is or
becomes empty produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake.llm.frames import prefix_columns, restore_columns
from reservelake.llm.language import UNDETERMINED
from reservelake.llm.minhash import MinHash
from reservelake.llm.mixing import mix_sources
from reservelake.llm.near_duplicates import drop_near_duplicates
from reservelake.llm.packing import pack_pieces
from reservelake.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    with_languages,
    with_toxicity,
)
from reservelake.llm.tokenizing import default_tokenizer_file, tokenize_pieces
from reservelake.session import materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low language identification score."""
    language_df = with_languages(
        prefix_columns(docs, **_columns_by_name("doc_id", "text", "lang"))
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore_columns(language_df.filter(is_known))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    prefixed_df = prefix_columns(docs, **_columns_by_name("doc_id", "text"))
    return restore_columns(
        with_toxicity(prefixed_df, read_table(spark, sf_dir, "labels")).filter(
            "predicted = 0"
        )
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents using MinHash on five-word shingles at 80 percent similarity."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    prefixed_df = prefix_columns(docs, **_columns_by_name("doc_id", "text", "source"))
    return restore_columns(mix_sources(prefixed_df, temperature=2.0, epochs=1.0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each sampled document into chunks of ``ids`` and pack them into training sequences."""
    chunks_df = tokenize_pieces(
        docs, default_tokenizer_file(), max_length=SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}

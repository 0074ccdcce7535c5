"""Queries that run each operator with its production parameters on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` for a subset of documents
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Queries that can be expressed in plain SQL are followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake.llm import warc
from reservelake.llm.frames import join_with_auto_broadcast
from reservelake.llm.html_extraction import ContentModel
from reservelake.llm.impact_search import ImpactIndex, quantize_vector
from reservelake.llm.language import LanguageModel
from reservelake.llm.minhash import MinHash
from reservelake.llm.mixing import mix_sources
from reservelake.llm.near_duplicates import find_near_duplicates
from reservelake.llm.packing import pack_pieces
from reservelake.llm.quality import NgramRatios, evaluate_quality
from reservelake.llm.sharding import assign_shards
from reservelake.llm.tokenizing import default_tokenizer_file, tokenize_pieces
from reservelake.llm.toxicity import ToxicityModel
from reservelake.session import make_scratch_path

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_languages(docs: DataFrame) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training."""
    held_out = _in_fold(0, folds=5)
    return LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.withColumn("held_out", held_out)
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document's toxicity, excluding a 25% ``held_out`` split from training."""
    held_out = _in_fold(2, folds=4)
    train_labels = labels.filter(~held_out).select("doc_id", "toxic")
    model = ToxicityModel.fit(
        join_with_auto_broadcast(
            docs.select("doc_id", "text"), train_labels, "doc_id", "inner"
        )
    )
    return model.score(docs.withColumn("held_out", held_out), threshold=0.3)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_pieces(
        docs, default_tokenizer_file(), max_length=SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=2.0, epochs=1.0
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of word bigrams."""
    minhash = MinHash(shingle_words=2, percent=80)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), minhash)


GROUP_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) = 1 THEN words
        ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records recovered by scanning them."""
    scratch_dir = make_scratch_path(spark, "warc")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/archives"
    )
    payload_bytes = F.length("payload").cast("long")
    scan = warc.scan_archives(archives).withColumn("payload_bytes", payload_bytes)
    records = warc.recover_records(scan.drop("payload"), gap_log=f"{scratch_dir}/gaps")
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    resolved = warc.resolve_revisits(records, ["payload_bytes"])
    return resolved.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector."""
    vector = quantize_vector(F.col("embedding"), scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return ImpactIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


SEARCH_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flags, using documents labelled good as the trusted corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    ratios = NgramRatios.fit(
        docs, trusted=join_with_auto_broadcast(docs, trusted_ids, "doc_id", "left_semi")
    )
    return evaluate_quality(docs, ratios).drop("text")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = ContentModel.fit_to_markup(pages).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_languages(docs).select("doc_id", "held_out", "lang_pred", "score")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, clustered by length, layout and script.

    Identical texts have identical coordinates, so they share a shard unless the group is too large.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (size / (F.regexp_count(text, F.lit("\n")) + 1)).alias("line_bytes"),
        (size / (F.length(text) + 1)).alias("character_bytes"),
    )
    sharded = assign_shards(
        metadata,
        [F.ln("size"), F.ln("line_bytes"), F.col("character_bytes")],
        size=F.col("size"),
        identity=F.col("doc_id"),
        group=F.col("text_crc32"),
        shards=16,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score of each document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_toxicity(docs, labels)
    return scored.select("doc_id", "held_out", "score", "predicted", "log_ratio")


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )

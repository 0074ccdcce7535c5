"""Cluster near-duplicate documents using an inverted index over MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its *tokens*, the (position, value) pairs of its signature. Two documents
   are a *candidate pair* if they share ``min_collisions`` tokens. With tokens sorted from rare to
   common, such a pair also shares a token before the last ``min_collisions - 1`` of either
   document. Only the posting lists of these *prefixes* are merged (prefix filtering), which skips
   the long lists of common phrases. Near duplicates produce many posting lists with identical
   members, and these are processed as a single list.
3. Verify candidates on the full shingle sets and compute the connected components of those edges.

No step enumerates all pairs in a cluster. Documents are first compared with the endpoints of their
posting lists, which connects a dense cluster of any size in linear time. The prefix lists then
yield just enough candidates to span the components that are still disconnected. The remaining
candidates are verified only if one of those spanning pairs fails verification.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.llm.components import connected_components
from reservelake.llm.frames import (
    join_with_auto_broadcast,
    prefix_columns,
    salted_join,
    let,
    restore_columns,
)
from reservelake.llm.minhash import MinHash
from reservelake.operators.joins import join_lookup
from reservelake.session import half_size_partitions, materialize, scratch_area

CHUNK_ROWS = 4096
# For posting lists up to this size, verifying a false positive is cheaper than shuffling parities.
SHORT_POSTING_LIST_SIZE = 16
PAIR_TYPE = "left long, right long"


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id reachable through near duplicates, and the document with
    that id is kept. Posting lists are merged in chunks of ``chunk_rows``, two chunks at a time.

    A null or blank ``text`` has no shingles and never matches. Rows with a null id never match
    either, and are kept. Duplicate rows get identical results. If different texts share an id, the
    near duplicates of each text are attributed to that id.
    """
    with scratch_area(docs.sparkSession) as persist_result:
        groups = _group_near_duplicates(docs, minhash, chunk_rows)
        return persist_result(
            groups.select("doc_id", "n_shingles", "component_id", "kept"), "groups"
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, deduplicating repeated non-blank rows."""
    with scratch_area(docs.sparkSession) as persist_result:
        groups = persist_result(
            _group_near_duplicates(docs, minhash, CHUNK_ROWS).filter(
                "is_copy OR NOT kept"
            ),
            "surplus",
        )
    keyed_docs = prefix_columns(docs, key=_document_key())
    retained = join_with_auto_broadcast(
        keyed_docs, groups.select("key"), "key", "left_anti"
    )
    duplicate_keys = groups.filter("kept AND key = original_key").select("key")
    if not duplicate_keys.isEmpty():
        deduplicated = join_with_auto_broadcast(
            keyed_docs, duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        retained = retained.unionByName(deduplicated)
    return restore_columns(retained)


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _group_near_duplicates(
    docs: DataFrame, minhash: MinHash, chunk_rows: int
) -> DataFrame:
    texts = docs.select(
        _document_key().alias("key"), F.col("doc_id").cast("long"), "text"
    )
    signed = texts.select("key", "doc_id", minhash.signature("text").alias("signature"))
    row_id = F.monotonically_increasing_id().alias("serial")
    signed = materialize(
        signed.select("key", "doc_id", "signature.*", row_id), "signatures"
    )
    is_eligible = F.expr("size > 0 AND doc_id IS NOT NULL")
    eligible = _with_canonical_rows(signed.filter(is_eligible))
    duplicates = materialize(eligible.filter("is_copy").select("serial"), "copies")
    canonical = join_with_auto_broadcast(
        signed.filter(is_eligible), duplicates, "serial", "left_anti"
    )
    components = _find_duplicate_components(texts, canonical, minhash, chunk_rows)
    ineligible = signed.filter(~is_eligible).select(
        "key", "doc_id", "size", F.lit(False).alias("is_copy")
    )
    component_id = F.coalesce("component", "original_id", "doc_id")
    return (
        _with_components(eligible, components)
        .unionByName(ineligible, allowMissingColumns=True)
        .withColumns({"n_shingles": F.col("size"), "component_id": component_id})
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _with_canonical_rows(signed: DataFrame) -> DataFrame:
    """Map each row to its canonical row: the one with the same shingle set and the smallest id."""
    canonical = F.min(F.struct("doc_id", "key", "serial")).alias("original")
    shingle_sets = signed.groupBy("fingerprint").agg(
        canonical, F.count("*").alias("count")
    )
    duplicate_sets = materialize(shingle_sets.filter("count > 1"), "shared-sets")
    joined = salted_join(
        signed, duplicate_sets, "fingerprint", "serial", "left"
    ).selectExpr(
        "key",
        "doc_id",
        "size",
        "serial",
        "coalesce(original.doc_id, doc_id) AS original_id",
        "original.key AS original_key",
        "coalesce(original.serial != serial, false) AS is_copy",
        "coalesce(count, 1) AS count",
    )
    return materialize(joined, "originals")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    row_counts = (
        df.filter("NOT is_copy")
        .groupBy("original_id")
        .agg(F.sum("count").alias("count"))
    )
    lookup = row_counts.join(
        components.withColumnRenamed("node", "original_id"), "original_id"
    )
    lookup = materialize(lookup, "linked-sets")
    return salted_join(df.drop("count"), lookup, "original_id", "serial", "left")


def _find_duplicate_components(
    texts: DataFrame, signed: DataFrame, minhash: MinHash, chunk_rows: int
) -> DataFrame:
    """Return the connected components formed by all verified candidate pairs."""
    with half_size_partitions(signed.sparkSession):
        prefixes = _build_prefixes(signed, minhash)

    def generate_candidates(
        keys: DataFrame, components: DataFrame, spanning: bool
    ) -> DataFrame:
        members = join_with_auto_broadcast(
            signed, keys.select("key"), "key", "left_semi"
        )
        tiles = _tiles(
            _build_prefix_postings(prefixes, members, components), members, chunk_rows
        )
        return _materialize_pairs(
            tiles.mapInArrow(
                lambda batches: minhash.matches(batches, spanning), PAIR_TYPE
            )
        )

    endpoint_pairs = _materialize_pairs(_pair_with_list_endpoints(prefixes))
    endpoint_texts = _get_paired_texts(endpoint_pairs, texts)
    components = connected_components(
        _verify_pairs(endpoint_pairs, endpoint_texts, minhash)
    )

    spanning_pairs = generate_candidates(prefixes, components, spanning=True)
    spanning_texts = _get_paired_texts(spanning_pairs, texts)
    edges = _verify_pairs(spanning_pairs, spanning_texts, minhash)
    components = connected_components(components.union(edges))
    if edges.count() == spanning_pairs.count():
        return components

    # Any skipped candidate pair is between documents that have already appeared in some pair.
    texts = endpoint_texts.union(spanning_texts).drop("count")
    paired_keys = materialize(texts.select("key"), "paired")
    remaining_pairs = generate_candidates(
        paired_keys, components, spanning=False
    ).subtract(endpoint_pairs.union(spanning_pairs))
    remaining_pairs = materialize(remaining_pairs, "matches")
    if remaining_pairs.isEmpty():
        return components
    edges = _verify_pairs(
        remaining_pairs, _get_paired_texts(remaining_pairs, texts), minhash
    )
    return connected_components(components.union(edges))


def _build_prefixes(signed: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each candidate document's ``prefix`` and matching posting list endpoints (``ends``).

    Near duplicates fall in the same or adjacent size classes, so a document skips posting lists
    that provably contain no other document in those classes.

    Random token collisions grow with the corpus, so each shared token is stored compactly: the
    length of its posting list and the ``serial`` of both endpoints, which compress well, unlike
    hashes. Lists that agree on all three values collapse into one in the prefixes. If their other
    members differ, this adds candidate pairs but never drops any.
    """
    min_collisions = minhash.min_collisions
    size_class = (
        (F.ln("size") / math.log(100.1 / minhash.percent))
        .cast("int")
        .alias("size_class")
    )
    postings = signed.select("serial", size_class, F.explode("tokens").alias("token"))
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("count"),
        F.min("serial").alias("head"),
        F.max("serial").alias("tail"),
        F.expr("bit_or(1L << size_class) AS classes"),
    )
    list_stats = materialize(list_stats.filter("count > 1"), "posting-lists")
    entry = F.struct("count", "head", "tail")
    entries = F.sort_array(F.collect_list(entry)).alias("lists")
    adjacent_mask = "(1L << (size_class - 1)) | (1L << (size_class + 1))"
    shared_tokens = (
        salted_join(postings, list_stats, "token", "serial")
        .filter(f"bit_count(classes) < count OR (classes & ({adjacent_mask})) != 0")
        # A task rarely holds two tokens of the same document, so map-side aggregation won't help.
        .repartition("serial")
        .groupBy("serial")
        .agg(entries)
    )
    endpoints = [
        _filter_by_min_count(F.col("lists")[field], min_collisions)
        for field in ("head", "tail")
    ]
    rarest_tokens = F.slice("lists", 1, F.size("lists") - min_collisions + 1)
    prefixes = shared_tokens.filter(F.size("lists") >= min_collisions).select(
        "serial",
        F.array_distinct(F.transform(rarest_tokens, lambda x: F.xxhash64(x))).alias(
            "prefix"
        ),
        F.array_union(*endpoints).alias("ends"),
    )
    return materialize(
        prefixes.join(signed.select("serial", "key"), "serial"), "prefixes"
    )


def _pair_with_list_endpoints(prefixes: DataFrame) -> DataFrame:
    """Pair documents with their ``ends`` by key. Endpoints with no prefix have no near duplicate."""
    endpoints = prefixes.selectExpr(
        "key AS left", "explode(array_remove(ends, serial)) AS serial"
    )
    keys = prefixes.selectExpr("serial", "key AS right")
    pairs = join_lookup(endpoints, keys, ["serial"], "inner", spread_by=["left"])
    return materialize(pairs.select("left", "right"), "end-pairs")


def _filter_by_min_count(values: Column, min_count: int) -> Column:
    """Return the array values that occur at least ``min_count`` times."""

    def filter_sorted(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: F.get(sorted_values, i + min_count - 1) == value,
        )

    return let(F.sort_array(values), filter_sorted)


def _build_prefix_postings(
    prefixes: DataFrame, signed: DataFrame, components: DataFrame
) -> DataFrame:
    labels = signed.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labels = labels.select("key", F.coalesce("component", "doc_id").alias("component"))
    members = materialize(labels.join(prefixes.drop("ends"), "key"), "members")
    previous_token = F.coalesce(F.get("prefix", F.col("at") - 1), "key").alias(
        "previous"
    )
    postings = members.select("*", F.posexplode("prefix").alias("at", "token"))
    return postings.select("token", "key", "component", previous_token)


def _tiles(postings: DataFrame, signed: DataFrame, chunk_rows: int) -> DataFrame:
    """Partition posting lists that span multiple components into tiles of one or two chunks.

    The largest component of a long list gets its own chunks, which are never paired with each
    other. Sketches and parities are joined to the postings only for the final shuffle.
    """
    component_sizes = postings.groupBy("token", "component").agg(
        F.count("*").alias("members")
    )
    list_stats = component_sizes.groupBy("token").agg(
        F.sum("members").alias("count"),
        F.max("members").alias("inside"),
        F.max_by("component", "members").alias("largest"),
    )
    list_stats = materialize(list_stats.filter("inside < count"), "open-lists")
    is_long = F.col("count") > chunk_rows
    in_largest = F.col("component") == F.col("largest")
    num_other_chunks = F.ceil((F.col("count") - F.col("inside")) / chunk_rows)
    num_largest_chunks = F.ceil(F.col("inside") / chunk_rows)
    chunk = (
        F.when(~is_long, 0)
        .when(in_largest, num_other_chunks + F.pmod("key", num_largest_chunks))
        .otherwise(F.pmod("key", num_other_chunks))
    )
    num_paired_chunks = num_other_chunks + F.when(
        is_long & ~in_largest, num_largest_chunks
    ).otherwise(0)
    entry = F.struct(
        "token",
        "component",
        "previous",
        chunk.alias("chunk"),
        num_paired_chunks.alias("partners"),
        (F.col("count") > SHORT_POSTING_LIST_SIZE).alias("needs_parity"),
    )
    entries = salted_join(postings, list_stats, "token", "key").groupBy("key")
    entries = entries.agg(F.collect_list(entry).alias("entries"))
    tile_cols = ["token", "low_chunk", "high_chunk"]
    return (
        signed.join(entries, "key")
        .select("key", "size", "sketch", "parity", F.inline("entries"))
        .withColumn("parity", F.when(F.col("needs_parity"), F.col("parity")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn("low_chunk", F.least("chunk", "partner"))
        .withColumn("high_chunk", F.greatest("chunk", "partner"))
        .drop("needs_parity", "partners", "partner")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "chunk")
    )


def _materialize_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(F.least("left", "right"), F.greatest("left", "right"))
    return materialize(
        ordered.toDF("left", "right").filter("left != right").distinct(), "matches"
    )


def _get_paired_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts referenced by the materialized ``pairs``, each with its pair ``count``."""
    pair_counts = (
        pairs.select(F.explode(F.array("left", "right")).alias("key"))
        .groupBy("key")
        .count()
    )
    paired_texts = join_with_auto_broadcast(
        texts, materialize(pair_counts, "match-ends"), "key", "inner"
    )
    return materialize(paired_texts.dropDuplicates(["key"]), "match-texts")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the document ids of the pairs whose texts are near duplicates."""
    for side, other_side in (("left", "right"), ("right", "left")):
        renames = {"key": side, "doc_id": f"{side}_id", "text": f"{side}_text"}
        pairs = salted_join(
            pairs, texts.withColumnsRenamed(renames), side, other_side
        ).drop("count")
    compared = pairs.withColumn(
        "is_link", minhash.are_near_copies("left_text", "right_text")
    )
    return materialize(
        compared.filter("is_link").select("left_id", "right_id"), "links"
    )

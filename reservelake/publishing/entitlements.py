"""Row-level security: a mapping table grants consumers access by reporting standard and cohort."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.operators.joins import join_lookup
from reservelake.session import materialize

GRANT_SCOPE = ("reporting_standard", "cohort_id")
WILDCARD = "*"
# Target average rows per delivery task, counting each row once per consumer.
ROWS_PER_PORTION = 500_000
# Salt buckets are hash-partitioned, so each partition needs several to keep sizes balanced.
SPLITS_PER_PARTITION = 8


def get_active_grants(entitlements_df: DataFrame) -> DataFrame:
    """Return unrevoked grants, excluding those with a null ``consumer_id`` or ``revoked``."""
    return entitlements_df.filter("consumer_id IS NOT NULL AND NOT revoked")


def resolve_granted_scopes(df: DataFrame, entitlements_df: DataFrame) -> DataFrame:
    """Resolve active grants against the reporting standards and cohorts in ``df``.

    Each (standard, cohort) pair is expanded into its four exact and wildcard join keys, which turns
    wildcard matching into an equi-join. A consumer appears once per scope, even if grants overlap.
    A consumer's scopes share a ``lot`` if and only if they are covered by the same grants.
    """
    join_keys = F.array(
        *(
            F.struct(standard.alias("reporting_standard"), cohort.alias("cohort_id"))
            for standard in (F.col("reporting_standard"), F.lit(WILDCARD))
            for cohort in (F.col("cohort_id"), F.lit(WILDCARD))
        )
    )
    scopes_df = (
        df.select(*GRANT_SCOPE).distinct().withColumn("named", F.explode(join_keys))
    )
    grants_df = get_active_grants(entitlements_df).dropna(subset=list(GRANT_SCOPE))
    grant_keys_df = grants_df.select(
        "consumer_id", F.struct(*GRANT_SCOPE).alias("named")
    )
    lot = F.xxhash64("consumer_id", F.sort_array(F.collect_set("named"))).alias("lot")
    granted_df = (
        scopes_df.join(grant_keys_df, "named")
        .groupBy("consumer_id", *GRANT_SCOPE)
        .agg(lot)
    )
    return materialize(granted_df, "granted-scopes")


def get_entitled_rows(
    view_df: DataFrame, scopes_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each row of ``view_df`` once per ``consumer_id`` whose granted scopes cover it.

    ``scopes_df`` comes from ``resolve_granted_scopes``; ``extra_columns`` are also selected from it.
    """
    joined_df = join_lookup(
        view_df, scopes_df, GRANT_SCOPE, "inner", spread_by=view_df.columns
    )
    return joined_df.select("consumer_id", *extra_columns, *view_df.columns)


def partition_entitled_rows(
    view_df: DataFrame,
    scope_counts_df: DataFrame,
    scopes_df: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return the entitled rows of a large view in partitions of about ``ROWS_PER_PORTION`` rows.

    A task that writes to multiple directories sorts all its rows first. Each scope is therefore
    salted in proportion to its row count times its consumer count. Rows are shuffled once, before
    being exploded per consumer.
    ``scope_counts_df`` must contain one row for every scope in ``view_df``, with its ``row_count``.
    """
    consumers = F.collect_list(F.struct("consumer_id", *extra_columns)).alias(
        "_holders"
    )
    counts_df = scope_counts_df.select(*GRANT_SCOPE, F.col("row_count").alias("_rows"))
    scope_stats_df = (
        scopes_df.groupBy(*GRANT_SCOPE)
        .agg(consumers)
        .join(counts_df, list(GRANT_SCOPE))
    )
    partitions_per_scope = F.col("_rows") * F.size("_holders") / ROWS_PER_PORTION
    plan_df = materialize(
        scope_stats_df.withColumn("_portions", partitions_per_scope).drop("_rows"),
        "portions",
    )
    required_partitions = math.ceil(
        plan_df.select(F.zeroifnull(F.sum("_portions"))).first()[0]
    )
    num_partitions = max(
        required_partitions, view_df.sparkSession.sparkContext.defaultParallelism
    )
    salt = F.pmod(
        F.xxhash64(*view_df.columns), F.ceil(F.col("_portions") * SPLITS_PER_PARTITION)
    )
    joined_df = join_lookup(
        view_df, plan_df, GRANT_SCOPE, "inner", spread_by=view_df.columns
    )
    partitioned_df = joined_df.repartition(num_partitions, *GRANT_SCOPE, salt)
    return partitioned_df.select(F.inline("_holders"), *view_df.columns)


def filter_view_for_consumer(
    view_df: DataFrame, entitlements_df: DataFrame, consumer_id: str
) -> DataFrame:
    """Filter a published view to the rows a consumer may read; empty without an active grant."""
    scopes_df = resolve_granted_scopes(
        view_df, entitlements_df.filter(F.col("consumer_id") == consumer_id)
    )
    return get_entitled_rows(view_df, scopes_df).drop("consumer_id")

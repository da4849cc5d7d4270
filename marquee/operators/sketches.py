"""Bounded-memory summaries: heavy hitters with a bounded error, and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import with_group_ordinal


def approx_top(df: DataFrame, column: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The k most frequent non-null values with estimated counts, ranked 1..k.

    Spark's frequent-items sketch keeps at most ``tracked`` values; counts are
    exact while there are no more, and off by at most a small multiple of the
    rows divided by ``tracked`` beyond that.
    """
    top = df.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"))
    return top.select(F.posexplode("top")).select(
        (F.col("pos") + 1).alias("rank"), F.col("col.item").alias(column), F.col("col.count").alias("n"))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, spread: float = 6.0,
                      slack: int = 10) -> DataFrame:
    """A uniform random subset of each stratum holding floor(p*n) or ceil(p*n) of its n rows.

    Each stratum's quota k is floor(p*n) plus a seeded coin for the fraction,
    so the expected share is exactly p.  Rows get a seeded random key and a
    stratum keeps its k lowest keys.  Only candidate rows, with a key below
    (k + spread sqrt(k) + slack) / n, are numbered (range-partitioned group ordinal,
    so a huge stratum is split across tasks); a stratum whose candidates
    fall short of k (probability far below one in a million) is numbered
    again in full.
    """
    rows = df.where(F.col(stratum).isNotNull())
    quota_n = F.col("__rows") * F.lit(fraction)
    coin = F.xxhash64(F.col(stratum), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    quotas = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("__rows")).select(
        stratum, (F.floor(quota_n) + F.when(coin < quota_n - F.floor(quota_n), 1).otherwise(0)).alias("__k"),
        "__rows")
    quotas = quotas.withColumn(
        "__t", F.least(F.lit(1.0), (F.col("__k") + spread * F.sqrt("__k") + slack) / F.col("__rows")))

    def keyed_rows(candidates: DataFrame, key_seed: int) -> DataFrame:
        return candidates.withColumn("__r", F.rand(key_seed)).join(quotas, stratum)

    keyed = keyed_rows(rows, seed)
    numbered = with_group_ordinal(keyed.where(F.col("__r") <= F.col("__t")), [stratum], ["__r"], "__seq",
                                  size_name="__m")
    kept = numbered.where((F.col("__m") >= F.col("__k")) & (F.col("__seq") <= F.col("__k")))
    # Strata with fewer candidates than their quota, including strata with no candidate at all.
    found = numbered.select(stratum, "__m").distinct()
    short = quotas.where(F.col("__k") > 0).join(found, stratum, "left") \
        .where(F.coalesce(F.col("__m"), F.lit(0)) < F.col("__k")).select(stratum)
    if short.count() > 0:
        retry = keyed_rows(rows.join(short, stratum, "left_semi"), seed + 1)
        redone = with_group_ordinal(retry, [stratum], ["__r"], "__seq", size_name="__m")
        kept = kept.unionByName(redone.where(F.col("__seq") <= F.col("__k")))
    return kept.drop("__r", "__seq", "__rows", "__m", "__k", "__t")

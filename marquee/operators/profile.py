"""Profiling operators: frequency tables, distinct counts, summaries, top-k and histograms.

Aggregations are single ``agg`` calls so that each statistic set costs one
scan; Catalyst plans them as partial (map-side) plus final aggregation, so a
hot key is pre-combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import attach_scalars


def value_counts(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct value of ``key`` (nulls form their own group)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(counts: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Most frequent first; ties by ascending key, a null key last among equals."""
    return counts.orderBy(F.col(name).desc(), F.col(key).asc_nulls_last())


def top_k(df: DataFrame, key: str, k: int = 10, name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null keys with rank 1..k (ties by smaller key).

    Planned as a per-partition top-k and a merge of at most ``k`` rows per
    partition, so no task ever holds more than the partial counts and k rows.
    """
    counts = value_counts(df.where(F.col(key).isNotNull()), key, name)
    order = [F.col(name).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, name)


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact distinct non-null counts, one output column per entry of ``columns``."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(out) for out, c in columns.items()])


def approx_distinct_counts(df: DataFrame, columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; exact 0 for an all-null column."""
    return df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(out) for out, c in columns.items()])


def numeric_summary(df: DataFrame, value: str) -> DataFrame:
    """Count, min, max, total, mean and population deviation of non-null ``value``."""
    v = F.col(value)
    return df.agg(
        F.count(v).alias("n"),
        F.min(v).cast("double").alias("min_rating"),
        F.max(v).cast("double").alias("max_rating"),
        F.sum(v).cast("double").alias("total"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stdev"),
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of an integer column from its lowest to its highest value.

    Bin b covers [lo + b*(hi-lo)/bins, lo + (b+1)*(hi-lo)/bins); the last bin
    also holds hi; empty bins are kept with n = 0; constant input falls in
    bin 0.  Bin numbers use exact integer arithmetic.  The edges are two
    scalars attached by a one-row broadcast, never a collect of the values.
    """
    v = F.col(value)
    present = df.select(v.cast("bigint").alias("__v")).where(F.col("__v").isNotNull())
    bounds = present.agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    span = F.col("__hi") - F.col("__lo")
    binned = attach_scalars(present, bounds).select(
        F.when(span == 0, F.lit(0))
        .otherwise(F.least(F.expr(f"((__v - __lo) * {bins}) div (__hi - __lo)"), F.lit(bins - 1)))
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.where(F.col("__lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.col("__lo").cast("double").alias("__lo"),
        F.col("__hi").cast("double").alias("__hi"),
    )
    span_d = F.col("__hi") - F.col("__lo")
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("__lo") + F.col("bin") * span_d / bins).alias("lo"),
            (F.col("__lo") + (F.col("bin") + 1) * span_d / bins).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )

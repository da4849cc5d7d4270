"""Delivered text files read as (file_name, line_no, line) rows, keeping file and line order.

Spark's text reader splits large files into blocks and packs small files
into shared tasks, so line numbers are rebuilt from the scan metadata: each
line's file and block start come from ``_metadata``, a monotonically
increasing id numbers the lines inside a task (consecutive within one block),
and the line counts of the earlier blocks of the same file give the offset.
The scan is checkpointed once so the ids are fixed.  The block table has one
row per file block, a small fraction of the data.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import split_fields
from marquee.operators import ingest as I
from marquee.operators.ordering import with_row_ordinal
from marquee.session import checkpoint_root


def _plain_path(c: Column) -> Column:
    """A scan path without the local 'file:' scheme, to compare with the caller's paths."""
    return F.regexp_replace(c, r"^file:(//)?", "")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given files (or folders) as (file_path, file_name, line_no, line).

    line_no is 1-based within each file; lines are kept verbatim (a trailing
    carriage return stays, as in the delivered text).
    """
    checkpoint_root(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    scan = spark.read.option("lineSep", "\n").text(paths).select(
        _plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    blocks = scan.groupBy("file_path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    earlier = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_path", "__block", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    lines = scan.join(offsets, ["file_path", "__block"])
    return lines.select(
        "file_path",
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        (F.col("__before") + F.col("__mid") - F.col("__first") + 1).alias("line_no"),
        "line",
    )


def read_ordered(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of several inputs as one sequence: inputs in argument order, files of one input by
    path, lines by line number; row_id numbers the whole sequence 1..N."""
    lines = read_lines(spark, paths)
    # Scans report paths as URLs; a plus sign stands for itself in those.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    position = None
    for i, p in enumerate(paths):
        plain = os.path.abspath(p) if "://" not in p else p
        match = (path == plain) | path.startswith(plain.rstrip("/") + "/")
        position = F.when(match, F.lit(i)) if position is None else position.when(match, F.lit(i))
    ranked = lines.withColumn("__arg", F.coalesce(position, F.raise_error(F.concat(F.lit("no argument names "), path)).cast("int")))
    return with_row_ordinal(ranked, ["__arg", "file_path", "line_no"]).drop("__arg")


def read_rating_files(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rating rows, quarantined lines) of tab-separated 'user item rating ts' files."""
    parsed = I.parse_rating_lines(read_lines(spark, paths))
    return I.good_rows(parsed, I.RATING_FIELDS), I.quarantined(parsed)


def read_member_files(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(typed member rows, quarantined lines) of pipe-separated 'id|age|gender|occupation|zip' files."""
    parsed = I.parse_member_lines(read_lines(spark, paths))
    return I.good_rows(parsed, I.MEMBER_FIELDS), I.quarantined(parsed)


def read_title_files(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(typed catalogue rows, quarantined lines) of pipe-separated 24-field catalogue files."""
    parsed = I.parse_title_lines(read_lines(spark, paths))
    return I.good_rows(parsed, I.TITLE_FIELDS), I.quarantined(parsed)


def read_lookup(spark: SparkSession, paths: str | Sequence[str], sep: str | None = None,
                names: Sequence[str] = ("value",)) -> DataFrame:
    """A small lookup list (genres, occupations, totals), blank lines skipped, split on ``sep``."""
    lines = read_lines(spark, paths).where(F.trim("line") != "")
    if sep is None:
        return lines.select(F.col("line").alias(names[0]))
    fields = split_fields("line", sep)
    return lines.select(*[F.get(fields, i).alias(n) for i, n in enumerate(names)])


PURCHASE_SCHEMA = "user_name STRING, product STRING, price DECIMAL(10,2)"


def read_purchase_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """A headerless comma-separated purchase log (buyer name, product, price) with exact decimal prices."""
    return spark.read.schema(PURCHASE_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(paths)

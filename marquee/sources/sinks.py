"""Writers: sorted tab-separated split files and atomic replacement of stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def number_text(c: str | Column) -> Column:
    """Render a number as text; whole doubles print without a fraction ('4' not '4.0')."""
    x = F.col(c) if isinstance(c, str) else c
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(whole, x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def tsv_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """Join columns with ``sep``; a null becomes an empty field (the field is kept)."""
    parts = [F.coalesce(number_text(c), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts)


def write_sorted_splits(df: DataFrame, path: str, by: Sequence[str], order: Sequence[str],
                        line_columns: Sequence[str], presorted: bool = False) -> None:
    """Write headerless text files, one folder per value of ``by``, each sorted by ``order``.

    The rows are range-partitioned on ``order`` once (``presorted`` means the
    caller already did, for example before fanning rows out to several
    outputs, so the shuffle moves each row only once).  Every output folder
    takes its rows from each range in turn, so part files read in name order
    are globally sorted.  Earlier output under ``path`` is replaced.
    """
    ranged = df if presorted else df.repartitionByRange(*order)
    lines = ranged.select(*by, *order, tsv_line(line_columns).alias("value"))
    (lines.sortWithinPartitions(*by, *order)
     .select(*by, "value")
     .write.mode("overwrite").partitionBy(*by).text(path))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a folder that jobs write to, by its declared schema; before the first file there are none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


#: Published versions, one row each, below the table; readers of the data skip names that start with an underscore.
PUBLISHED = "_published"

#: Folders of table versions that this application has written.
_written_here: set[str] = set()


def _published(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Highest published version of a table and its folder, or None when there is none."""
    try:
        row = spark.read.schema("version int, folder string").parquet(f"{path}/{PUBLISHED}").agg(F.max(F.struct("version", "folder")).alias("v")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row.v and (row.v.version, row.v.folder)


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the latest published version of a table, or None when nothing is published yet."""
    latest = _published(spark, path)
    return latest and latest[0]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest published version of a table, or None when nothing is published yet."""
    latest = _published(spark, path)
    return latest and spark.read.parquet(f"{path}/{latest[1]}")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a versioned table with ``df`` as one change and return the new contents.

    The rows go to a folder of their own under ``path``, so ``df`` may read the
    table it replaces and an unfinished write is never mixed with a later one.
    When they are complete, one small file names the folder as the new version;
    readers see the old version until then.  Earlier versions stay until
    :func:`expire_versions` is called.
    """
    spark = df.sparkSession
    version = (current_version(spark, path) or 0) + 1
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    # Otherwise every task would write a file for each value.
    rows = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    _written_here.add(f"{path}/{folder}")
    marker = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    marker.write.mode("append").parquet(f"{path}/{PUBLISHED}")
    return spark.read.schema(df.schema).parquet(f"{path}/{folder}")


def expire_versions(spark: SparkSession, path: str, keep: int = 2) -> list[int]:
    """Delete the data of all but the ``keep`` newest versions of a table; returns the versions deleted.

    Kept versions aren't touched, so they stay readable meanwhile, and a stopped
    clean-up can be run again.  Only what this application wrote itself is deleted;
    versions of earlier runs are left to the storage's own retention rules.
    """
    if _published(spark, path) is None:
        return []
    versions = spark.read.schema("version int, folder string").parquet(f"{path}/{PUBLISHED}").orderBy(F.desc("version")).collect()
    deleted = []
    for row in versions[keep:]:
        folder = f"{path}/{row.folder}"
        if folder in _written_here:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            _written_here.discard(folder)
            deleted.append(row.version)
    return deleted

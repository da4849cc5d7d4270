"""Tables of vectors, and comparing many of them with many others in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows and queries that meet in one task at a time.
ROWS, QUERIES = 8192, 1024


def usable_vectors(table: DataFrame, *more: Column) -> DataFrame:
    """``vec_id``, ``vector`` and ``more``, one row per id, of the rows whose ``embedding`` can be compared.

    Rows without id or vector, or with a null or infinite component or NaN, are left
    out.  Of rows with the same id the one with the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", vector.alias("vector"), *more).filter(F.col("vec_id").isNotNull() & finite)
    others = [c for c in rows.columns if c != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out, values = np.zeros((len(vectors), width)), vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def first_ranked(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties by smaller id."""
    chosen = np.arange(len(scores))
    if len(scores) > k:
        chosen = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def compare_blocks(rows: DataFrame, queries: DataFrame, n_rows: int, n_queries: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(rows, queries)`` of every block of rows with every block of queries.

    Both have distinct ``vec_id``, by which they are dealt evenly, so no task gets more
    than about one block of each, however large the tables are.
    """
    row_blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((n_rows, ROWS), (n_queries, QUERIES)))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    tasks, key = row_blocks * query_blocks, ["row_block", "query_block"]
    rows = rows.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    queries = queries.select("*", every(row_blocks).alias("row_block"), block(query_blocks).alias("query_block"))
    # A stated number of partitions, as small blocks with much work would be merged into one task otherwise.
    dealt = [side.repartition(tasks, *key).groupBy(*key) for side in (rows, queries)]
    return dealt[0].cogroup(dealt[1]).applyInArrow(compare, schema)

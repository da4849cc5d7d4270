"""Nearest vectors by multi-index hashing of binary codes.

Vectors become binary codes by learned rotations: each bit says on which side
of a rotated axis a vector lies, so near vectors differ in few bits.  Codes are
cut into substrings, and every substring has an index of its own.  If two codes
differ in at most r bits, one of their m substrings differs in at most r / m;
looking up all values that close finds every code within r bits.  Those found
are ranked by the distance of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import materialized
from marquee.llm.vectors import compare_blocks, first_ranked, matrix, usable_vectors

#: Bits of a substring.
PIECE = 16

#: Vectors at most that teach the rotations and give every query its radius.
SAMPLE = 4096


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Centre and axes of the codes: rotations that leave the sample close to the corners of a cube."""
    centre = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    centred, rng, axes = sample - centre, np.random.default_rng(5), []
    while sum(a.shape[1] for a in axes) < bits:
        turn = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ turn > 0, 1.0, -1.0))
            turn = left @ right
        axes.append(turn)
    return centre, np.hstack(axes)[:, :bits]


def codes_of(vectors: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    return np.packbits((vectors - centre) @ axes > 0, axis=1).view(np.uint16)


@lru_cache(maxsize=PIECE + 1)
def _changes(distance: int) -> np.ndarray:
    """All ways to change exactly ``distance`` bits of a substring."""
    values = np.arange(1 << PIECE, dtype=np.uint16)
    return values[np.bitwise_count(values) == distance]


class SubstringIndex:
    """The codes of a block by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = np.argsort(codes, axis=0, kind="stable")
        self.values, self.starts = [], []
        for piece in range(codes.shape[1]):
            values, starts = np.unique(codes[self.orders[:, piece], piece], return_index=True)
            self.values.append(values)
            self.starts.append(np.append(starts, len(codes)))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        share, rest = divmod(radius, len(code))
        found = np.zeros(len(self.codes), np.bool_)
        for piece, own in enumerate(code):
            # Only the first substrings need the rounded-up share of the radius.
            reach = share if piece <= rest else share - 1
            values, starts = self.values[piece], self.starts[piece]
            if reach <= 2:
                wanted = np.concatenate([values[:0], *(own ^ _changes(k) for k in range(reach + 1))])
                at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
                met = at[values[at] == wanted]
            else:  # more values to look up than there are
                met = np.flatnonzero(np.bitwise_count(values ^ own) <= reach)
            sizes = starts[met + 1] - starts[met]
            at = np.repeat(starts[met] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found[self.orders[at, piece]] = True
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code).sum(axis=1) <= radius]


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    apart = vectors - query
    return np.sqrt((apart * apart).sum(axis=1))


FOUND = "query_id long, vec_id long, score double"


def _found(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    counts = [len(ids) for _, ids, _ in rows]
    columns = np.repeat(np.array([query for query, *_ in rows], np.int64), counts), *(
        np.concatenate([r[k] for r in rows]) if rows else np.zeros(0, kind) for k, kind in ((1, np.int64), (2, np.float64)))
    return pa.Table.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, bits: int = 128) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that meets ``is_query``.

    ``table`` has ``vec_id`` and ``embedding``; zero vectors and those that
    :func:`~marquee.llm.vectors.usable_vectors` leaves out take no part, repeated ids
    count once, and short vectors end in zeros.  All rows are indexed.  A query's radius
    is what its ``k`` nearest vectors of a sample of at most 4,096 need, so it grows
    where vectors are sparse; the search returns ``k`` rows wherever there are as many.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller ``vec_id``.
    """
    rows = materialized(usable_vectors(table).filter(F.exists("vector", lambda x: x != 0)), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("width")).first()
    width = sizes.width
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample, sample_ids = matrix(chosen.column("vector"), width), chosen.column("vec_id").to_numpy()
    centre, axes = learn_rotations(sample, bits)
    sample_codes = codes_of(sample, centre, axes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codes_of(matrix(batch.column("vector"), width), centre, axes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())], ["vec_id", "vector", "code"])

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to every query its nearest sampled vectors and the radius that they need."""
        for batch in batches:
            added = []
            for query_id, query, code in zip(batch.column("vec_id").to_pylist(), matrix(batch.column("vector"), width), batch.column("code").to_pylist()):
                others = np.flatnonzero(sample_ids != query_id)
                apart = distances(sample[others], query)
                best = first_ranked(-apart, sample_ids[others], k)
                bits_apart = np.bitwise_count(sample_codes[others[best]] ^ np.frombuffer(code, np.uint16)).sum(axis=1)
                enough = len(best) == k
                added.append((int(bits_apart.max()) if enough else bits, float(apart[best[-1]]) if enough else float("inf"), sample_ids[others[best]], apart[best]))
            columns = [pa.array([a[i] for a in added], kind) for i, kind in enumerate((pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["vec_id", "vector", "code", "radius", "limit", "near", "near_scores"])

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows:
            return _found([])
        unpack = lambda codes: np.frombuffer(b"".join(codes.to_pylist()), np.uint16).reshape(len(codes), -1)
        ids, vectors, index = block.column("vec_id").to_numpy(), matrix(block.column("vector"), width), SubstringIndex(unpack(block.column("code")))
        found = []
        for query_id, query, code, radius, limit in zip(queries.column("vec_id").to_pylist(), matrix(queries.column("vector"), width), unpack(queries.column("code")),
                                                        queries.column("radius").to_pylist(), queries.column("limit").to_pylist()):
            near = index.within(code, radius)
            near = near[ids[near] != query_id]
            apart = distances(vectors[near], query)
            near, apart = near[apart <= limit], apart[apart <= limit]
            best = first_ranked(-apart, ids[near], k)
            found.append((query_id, ids[near[best]], apart[best]))
        return _found(found)

    index = materialized(rows.mapInArrow(encode, "vec_id long, vector array<double>, code binary"), "vector-index")
    queries = materialized(index.filter(is_query).mapInArrow(
        aim, "vec_id long, vector array<double>, code binary, radius int, limit double, near array<long>, near_scores array<double>"), "vector-queries")
    sampled = queries.select(F.col("vec_id").alias("query_id"), F.explode(F.arrays_zip("near", "near_scores")).alias("near")).select(
        "query_id", F.col("near.near").alias("vec_id"), F.col("near.near_scores").alias("score"))
    met = compare_blocks(index, queries.drop("near", "near_scores"), sizes.rows, sizes.queries, search, FOUND)
    best = sampled.unionByName(met).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Shared steps of the searches for repeated passages.

A search describes stretches of a text whose windows may be repeated as rows
of ``RUNS``: ``seed`` is a hash of something that all windows of the stretch
contain, ``content`` a hash of the whole stretch.  Stretches with equal
content hold equal windows; stretches with equal seeds and different content
may share some of them and are looked at more closely in a next pass; all
others are done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.llm.hashing import mix
from marquee.llm.skew import FREQUENT
from marquee.llm.storage import materialized

DOCUMENT_KEY = ["id_key", "text_key"]

#: Seeds with more stretches than this may be dealt to several tasks, and their stretches never meet in one worker's memory.
FREQUENT_FROM = 1000

#: start, windows and anchor count values from the start of the text; anchor is relative to start.
#: copies: 0 for a stretch that its own task found to repeat an earlier one, else 1, or 2 if it stands for such copies.
RUNS = "seed long, content long, id_key long, text_key long, start int, windows int, anchor int, copies int"


def with_document_keys(documents: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (and ``more``) with a key that needs no unique ids.

    Rows equal in both columns share the key, and get the same result.  Null
    texts count as empty; documents without an id sort first.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        text.alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("id_key"),
        F.xxhash64(F.col("doc_id").isNull(), text).alias("text_key"),
        *more,
    )


def run_batch(parts: list[tuple[np.ndarray, ...]], id_key: np.ndarray, text_key: np.ndarray, ties_stay: bool) -> pa.RecordBatch:
    """Rows of ``RUNS`` from (seed, content, document number, start, windows, anchor) arrays.

    Copies inside the batch are combined before anything is shuffled: the first
    by document and start stands for them, and the others get seeds of their
    own, so that a passage with very many copies never meets in one task.
    ``ties_stay``: stretches at the same place of equal rows are no copies.
    """
    seed, content, document, start, windows, anchor = (np.concatenate(x) for x in zip(*parts))
    ids, texts = id_key[document], text_key[document]
    order = np.lexsort((start, texts, ids, content, seed))
    new = np.ones(len(order), np.bool_)
    new[1:] = (seed[order][1:] != seed[order][:-1]) | (content[order][1:] != content[order][:-1])
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = ~new
    if ties_stay:
        copy &= (ids[order] != ids[leader]) | (texts[order] != texts[leader]) | (start[order] != start[leader])
    copies = np.ones(len(order), np.int32)
    copies[leader[copy]] = 2
    copies[order[copy]] = 0
    alone = copies == 0
    seed = np.where(alone, mix(content ^ texts.view(np.uint64) ^ mix(start.astype(np.uint64) + np.uint64(1))), seed)
    columns = [seed.view(np.int64), content.view(np.int64), ids, texts, start.astype(np.int32), windows.astype(np.int32), anchor.astype(np.int32), copies]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in RUNS.split(", ")])


def compare_runs(runs: DataFrame, first_stays: bool, single: bool = False) -> DataFrame:
    """Stretches that are repeated as a whole (``repeated``) or may be in part (``open``).

    ``frequent`` marks those whose seed has more than ``FREQUENT_FROM`` stretches.

    ``first_stays``: the first by document and start isn't repeated, only the later ones are.
    Of equal stretches one stays open and stands for all in the next pass.  ``single``:
    every stretch is one window and its seed says as much as its content, so none stays open.

    Stretches are dealt by seed.  The most frequent seeds, short passages with very many
    different surroundings, are looked up in place and their stretches dealt by content,
    so these are spread over many tasks too.
    """
    def judged(rows: DataFrame, alike: WindowSpec, several: Column, frequent: Column) -> DataFrame:
        place = F.rank().over(alike.orderBy(*DOCUMENT_KEY, "start"))
        repeated = (F.col("place") > 1) if first_stays else (F.sum("copies").over(alike) > 1)
        return (
            rows.withColumn("place", place)
            .withColumn("repeated", repeated | (F.col("copies") == 0))
            .withColumn("open", (F.col("place") == 1) & several)
            .withColumn("frequent", frequent)
            .filter("repeated or open")
            .drop("place", "copies")
        )

    seeded = Window.partitionBy("seed")
    by_seed = lambda rows: judged(
        rows, Window.partitionBy("seed", "content"), F.min("content").over(seeded) != F.max("content").over(seeded),
        F.count("*").over(seeded) > FREQUENT_FROM)
    if single:
        return by_seed(runs)
    counted = runs.groupBy("seed").agg(F.count("*").alias("times")).filter(F.col("times") > FREQUENT_FROM)
    frequent = materialized(counted.orderBy(F.desc("times")).limit(FREQUENT).select("seed"), "frequent-seeds")
    if frequent.isEmpty():
        return by_seed(runs)
    rest = by_seed(runs.join(F.broadcast(frequent), "seed", "left_anti"))
    return rest.unionByName(judged(runs.join(F.broadcast(frequent), "seed"), Window.partitionBy("content"), F.lit(True), F.lit(True)))


def stretches_by_document(runs: DataFrame) -> DataFrame:
    """One row per document key with its stretches, at most a few per window of the text."""
    return runs.groupBy(*DOCUMENT_KEY).agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))


def runs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start, windows and anchor of the stretches in a batch's ``runs`` column (null: none)."""
    runs = batch.column("runs")
    fields = runs.flatten()
    lengths = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    document = np.repeat(np.arange(len(runs)), lengths)
    return document, *(fields.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags the positions inside any of the stretches."""
    edges = np.zeros(length + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0

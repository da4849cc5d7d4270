"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Anchors are joined by a spanning tree of short edges.  If a row's score with the
parent is known, its score with the child differs by at most the length of the
edge times the norm of the row.  Only rows whose bounds reach the window of
scores in question are scored again; the others pass their bounds on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import materialized
from marquee.llm.vectors import compare_blocks, first_ranked, matrix, usable_vectors

SCORED = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, distance) with parents first; the root's parent is -1, the origin."""
    squares = (anchors * anchors).sum(axis=1)
    distance, parent = squares.copy(), np.full(len(anchors), -1)
    tree, waiting = [], np.ones(len(anchors), np.bool_)
    for _ in range(len(anchors)):
        nearest = int(np.argmin(np.where(waiting, distance, np.inf)))
        waiting[nearest] = False
        tree.append((nearest, int(parent[nearest]), float(np.sqrt(((anchors[nearest] - (anchors[parent[nearest]] if parent[nearest] >= 0 else 0)) ** 2).sum()))))
        apart = squares + squares[nearest] - 2 * (anchors @ anchors[nearest])
        closer = waiting & (apart < distance)
        distance[closer], parent[closer] = apart[closer], nearest
    return tree


def scored_by_bounds(anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the positions and scores of the rows that it wants.

    ``wanted(anchor, low, high)`` flags rows by the bounds of their scores.
    """
    norms = np.sqrt((rows * rows).sum(axis=1))
    tree = spanning_tree(anchors)
    last_child = {parent: child for child, parent, _ in tree}
    known = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
    for anchor, parent, edge in tree:
        reach = (edge * norms) * (1 + 1e-9) + 1e-6  # covers rounding
        low, high = known[parent][0] - reach, known[parent][1] + reach
        chosen = np.flatnonzero(wanted(anchor, low, high))
        if 4 * len(chosen) > len(rows):
            low = high = rows @ anchors[anchor]
            scores = low[chosen]
        else:
            scores = low[chosen] = high[chosen] = rows[chosen] @ anchors[anchor]
        if last_child[parent] == anchor:
            del known[parent]
        if anchor in last_child:
            known[anchor] = low, high
        yield anchor, chosen, scores


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives the best-scored rows of other labels within a window.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; rows without a label and those that
    :func:`~marquee.llm.vectors.usable_vectors` leaves out take no part, repeated ids
    count once, and short vectors end in zeros.  Components are rounded down after
    multiplying by ``scale``, so scores, the inner products, are whole numbers and exact up
    to 2**53.  Positives are the ``positives`` best-scored other rows of the anchor's
    label.  Negatives are the first ``negatives`` rows of other labels that score from
    ``low`` to ``high`` percent of the positive's score.  Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = usable_vectors(table.filter("label is not null"), F.col("label").cast("long").alias("label"))
    rows = materialized(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))), "whole-vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("width")).first()

    def values(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix(block.column("vector"), sizes.width)

    def table_of(found: list[tuple[int, int, float, np.ndarray, np.ndarray]]) -> pa.Table:
        counts = [len(f[3]) for f in found]
        columns = [pa.array(np.repeat(np.array([f[k] for f in found], kind), counts)) for k, kind in enumerate((np.int64, np.int64, np.float64))]
        columns += [pa.array(np.concatenate([np.zeros(0, kind), *(f[k] for f in found)])) for k, kind in ((3, np.int64), (4, np.float64))]
        return pa.Table.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    def find_positives(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not block.num_rows or not anchors.num_rows:
            return table_of([])
        (ids, labels, vectors), (anchor_ids, anchor_labels, anchor_vectors) = values(block), values(anchors)

        def wanted(anchor: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            alike = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
            sure = least[alike]
            return alike & (most >= np.partition(sure, -positives)[-positives]) if len(sure) > positives else alike

        found = []
        for anchor, chosen, scores in scored_by_bounds(anchor_vectors, vectors, wanted):
            best = first_ranked(scores, ids[chosen], positives)
            found.append((int(anchor_ids[anchor]), 0, 0.0, ids[chosen[best]], scores[best]))
        return table_of(found)

    def find_negatives(block: pa.Table, anchors: pa.Table) -> pa.Table:
        if not block.num_rows or not anchors.num_rows:
            return table_of([])
        (ids, labels, vectors), (anchor_ids, anchor_labels, anchor_vectors) = values(block), values(anchors)
        windows = [[(p["vec_id"], p["score"]) for p in own] for own in anchors.column("positives").to_pylist()]

        def wanted(anchor: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            scores = [score for _, score in windows[anchor]]
            return (labels != anchor_labels[anchor]) & (100 * most >= low * min(scores)) & (100 * least <= high * max(scores))

        found = []
        for anchor, chosen, scores in scored_by_bounds(anchor_vectors, vectors, wanted):
            for positive_id, score in windows[anchor]:
                inside = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                best = inside[first_ranked(scores[inside], ids[chosen[inside]], negatives)]
                found.append((int(anchor_ids[anchor]), positive_id, score, ids[chosen[best]], scores[best]))
        return table_of(found)

    def best_ranked(found: DataFrame, key: list[str], count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= count)

    anchors = materialized(rows.filter(is_anchor), "anchors")
    alike = best_ranked(compare_blocks(rows, anchors, sizes.rows, sizes.anchors, find_positives, SCORED), ["anchor_id"], positives)
    # A positive with a negative score has an empty window.
    targets = alike.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    aimed = materialized(anchors.join(targets, "vec_id"), "anchors-with-positives")
    others = compare_blocks(rows, aimed, sizes.rows, sizes.anchors, find_negatives, SCORED)
    return best_ranked(others, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))

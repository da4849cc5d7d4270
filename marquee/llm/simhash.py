"""Group near-duplicate documents by the distance of their SimHash fingerprints.

Pigeonhole blocks: the 64 bits are cut into twice as many blocks as bits may
differ, so fingerprints close enough agree on half of the blocks at least.
Distinct fingerprints meet under every such choice of blocks, and the Hamming
distance of those that meet is verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.components import component_labels
from marquee.llm.repeats import DOCUMENT_KEY, with_document_keys
from marquee.llm.skew import join_lookup
from marquee.llm.storage import materialized
from marquee.llm.texts import from_texts

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_GROUP = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it.

    Words are parted by ASCII white space, A-Z count as a-z, and every
    occurrence of a shingle counts.  A text with fewer words than a shingle is
    one shingle; one without words has fingerprint zero.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    grams = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_HASH, map(b" ".join, grams)), "<u8", count)
    ones = sum(np.unpackbits(hashes[i : i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
               for i in range(0, count, 65536))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int, keep: Sequence[str | Column]) -> DataFrame:
    """``keep`` and the signed 64-bit ``fingerprint`` of every row; a null text has no words."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts)).view(np.int64))]
    return from_texts(documents, keep, T.StructType([T.StructField("fingerprint", T.LongType())]), compute)


def block_masks(distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` bits agree on at least one."""
    blocks = max(2 * distance, 1)
    limits = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(low, high)) for low, high in zip(limits, limits[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


class _Forest:
    """Groups of numbered items, joined by arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (deeper := self.root[self.root] != self.root).any():
                self.root[deeper] = self.root[self.root[deeper]]


def _join_close(forest: _Forest, item: np.ndarray, group: np.ndarray, value: np.ndarray, free: int, distance: int) -> None:
    """Join the items of equal ``group`` (sorted) whose values differ in at most ``distance`` bits.

    Groups of up to 1,024 items are compared pair by pair.  Larger ones are cut
    again on the bits that may still differ, ``free``: close values agree on one
    of ``distance`` + 1 parts of those.
    """
    limits = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    sizes = np.diff(limits)
    bits = [b for b in range(64) if free >> b & 1]
    cut = len(bits) > 10
    small = np.repeat(sizes <= _GROUP if cut else np.ones(len(sizes), np.bool_), sizes)
    at = np.flatnonzero(small)
    for lag in range(1, int(sizes.max(initial=1))):
        at = at[at + lag < len(group)]
        at = at[group[at] == group[at + lag]]
        if not len(at):
            break
        near = at[np.bitwise_count(value[at] ^ value[at + lag]) <= distance]
        forest.join(item[near], item[near + lag])
    if not small.all():
        item, group, value = item[~small], group[~small], value[~small]
        parts = np.array_split(bits, distance + 1)
        for part in parts:
            mask = sum(1 << int(b) for b in part)
            order = np.lexsort((value & np.uint64(mask), group))
            key = value[order] & np.uint64(mask)
            finer = np.cumsum(np.concatenate(([0], (group[order][1:] != group[order][:-1]) | (key[1:] != key[:-1]))))
            _join_close(forest, item[order], finer, value[order], free & ~mask, distance)


def _links(distance: int, masks: list[int]):
    """Links that connect the fingerprints of sorted blocks as all close pairs would."""
    def link(rows: pa.Table) -> pa.RecordBatch:
        which, shared, value = (rows.column(k).to_numpy() for k in ("mask", "shared", "fingerprint"))
        value = value.view(np.uint64)
        group = np.cumsum(np.concatenate(([0], (which[1:] != which[:-1]) | (shared[1:] != shared[:-1]))))
        forest = _Forest(len(value))
        for k in np.unique(which).tolist():
            own = np.flatnonzero(which == k)
            _join_close(forest, own, group[own], value[own], ~masks[k] & (2**64 - 1), distance)
        linked = np.flatnonzero(forest.root != np.arange(len(value)))
        return pa.RecordBatch.from_arrays([pa.array(value[x].view(np.int64)) for x in (linked, forest.root[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last block may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.slice(batch.num_rows - 1).to_pylist()[0]
            open_ = (np.asarray(batch.column("mask")) == last["mask"]) & (np.asarray(batch.column("shared")) == last["shared"])
            start = int(np.argmax(open_))
            if start:
                yield link(pa.Table.from_batches([*held, batch.slice(0, start)]))
                held = []
            held.append(batch.slice(start))
        if held:
            yield link(pa.Table.from_batches(held))
    return run


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) with the same components as all pairs within ``distance`` bits."""
    masks = block_masks(distance)
    signed = [m - (m >> 63 << 64) for m in masks]
    choices = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)))
    blocks = distinct.select("fingerprint", F.explode(choices).alias("block")).select("block.mask", "block.shared", "fingerprint")
    grouped = blocks.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return grouped.mapInArrow(_links(distance, masks), "a long, b long")


def simhash_groups(documents: DataFrame, shingle: int = 3, distance: int = 3, keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, those without words too; ``component_id`` is the smallest ``doc_id``
    reachable over links, itself included (null only if all of the group are
    null).  Returns ``keep``, ``fingerprint`` (signed 64 bits), ``component_id`` and
    ``group``, which names the group even without ids, one row per input row.
    """
    marked = materialized(fingerprints(documents, shingle, [F.struct(*keep).alias("kept"), "doc_id"]), "fingerprints")
    distinct = materialized(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(distinct, distance))
    labelled = materialized(distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "times", F.coalesce("label", "fingerprint").alias("label")), "labelled-fingerprints")
    groups = labelled.groupBy("label").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    different, total = labelled.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    members = join_lookup(labelled, groups, "label", "members", different).select("fingerprint", "times", "component_id", F.col("label").alias("group"))
    return join_lookup(marked, members, "fingerprint", "times", total).select("kept.*", "fingerprint", "component_id", "group")


def one_of_each_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Whole rows of ``documents``, one for each near-duplicate group.

    The smallest ``doc_id`` stays; a row without id only where none of its group has one.
    """
    keyed = with_document_keys(documents, F.struct("*").alias("document"))
    groups = simhash_groups(keyed, shingle, distance, keep=[F.col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY])
    chosen = groups.groupBy("group").agg(F.min(F.struct("nameless", *DOCUMENT_KEY)).alias("first")).select("first.*").drop("nameless")
    return keyed.join(chosen, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY).select("document.*")

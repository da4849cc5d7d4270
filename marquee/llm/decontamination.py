"""Find benchmark passages in a training corpus.

The normalised word windows of the benchmark are broadcast as a hash set;
every window of the training texts is looked up in it, and a hit counts only
after its words have been compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.hashing import WORD_BASE, RunHash, byte_hash, text_chunks, word_spans
from marquee.llm.repeats import covered

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = ~(((LOWER >= 0x30) & (LOWER <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80))


class WindowSet:
    """The word windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        texts = pa.array([text for _, text in items], pa.binary())
        self.names = [name for name, _ in items]
        found = []
        self.words: list[list[bytes]] = []
        for first, data, offsets in text_chunks(texts):
            data = LOWER[data]
            starts, ends = word_spans(data, offsets, SEPARATORS)
            hashed = RunHash(byte_hash(data)(starts, ends), WORD_BASE)
            limits = np.searchsorted(starts, offsets)
            text = data.tobytes()
            for i, (low, high) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
                self.words.append([text[s:e] for s, e in zip(starts[low:high].tolist(), ends[low:high].tolist())])
                length = min(window, high - low)
                at = np.arange(low, high - length + 1) if length else np.zeros(0, np.int64)
                found.append(np.stack([hashed(at, at + length), np.full(len(at), length, np.uint64), np.full(len(at), first + i, np.uint64), (at - low).astype(np.uint64)]))
        hashes, lengths, item, place = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.length, self.item, self.place = hashes[order], *(x[order].astype(np.int64) for x in (lengths, item, place))
        self.lengths = np.unique(self.length).tolist()
        self.seen = np.zeros(1 << 20, np.bool_)  # most windows of the corpus end here
        self.seen[self.hashes >> np.uint64(44)] = True

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """Number of words, hit word ranges and names of the items of every text."""
        counts, ranges, names = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
        for first, data, offsets in text_chunks(texts):
            data = LOWER[data]
            starts, ends = word_spans(data, offsets, SEPARATORS)
            limits = np.searchsorted(starts, offsets)
            counts[first : first + len(offsets) - 1] = np.diff(limits)
            hashed = RunHash(byte_hash(data)(starts, ends), WORD_BASE)
            for length in self.lengths:
                at = np.arange(len(starts) - length + 1)
                hashes = hashed(at, at + length)
                at = at[self.seen[hashes >> np.uint64(44)]]
                text = np.searchsorted(limits, at, "right") - 1
                inside = at + length <= limits[text + 1]
                at, text = at[inside], text[inside]
                low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
                for k in np.flatnonzero(high > low).tolist():
                    word = int(at[k])
                    words = [data[starts[w] : ends[w]].tobytes() for w in range(word, word + length)]
                    for j in range(int(low[k]), int(high[k])):
                        if self.length[j] == length and self.words[self.item[j]][self.place[j] : self.place[j] + length] == words:
                            i, begin = int(text[k]), word - int(limits[text[k]])
                            names[first + i].add(self.names[self.item[j]])
                            if not ranges[first + i] or ranges[first + i][-1] != (begin, begin + length):
                                ranges[first + i].append((begin, begin + length))
        return counts, ranges, names


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep: Sequence[str | Column] = ("doc_id",),
                      block_bytes: int = 4_000_000) -> DataFrame:
    """Words of ``documents`` that lie in an occurrence of a window of ``benchmark``.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``),
    or all its words if it has fewer; an item without words has none.  A-Z count
    as a-z.  Returns ``keep`` and ``n_words``, ``n_hit`` (words inside any
    occurrence) and ``items`` (ids of the items found, as sorted strings, each
    once; an item without id is named by an empty string), one row per document.

    The benchmark is measured first and broadcast in blocks of about
    ``block_bytes`` of text; every block is one more pass inside the same stage.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = documents.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"))
    for block in range(blocks):
        chosen = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(r[0], bytes(r[1])) for r in chosen.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")).cast("binary")).collect()]
        rows = _scan(rows, spark.sparkContext.broadcast(WindowSet(items, window)), last=block == blocks - 1)
    return rows.select("kept.*", "n_words", "n_hit", "items")


def _scan(rows: DataFrame, windows: Broadcast, last: bool) -> DataFrame:
    """Look up one block of windows, adding to the hits of the blocks before."""
    found = "n_words long, n_hit long, items array<string>" if last else "text string, hits array<struct<start:int, end:int>>, items array<string>"
    schema = T.StructType([rows.schema["kept"], *T.StructType.fromDDL(found).fields])
    again = "hits" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ranges, names = windows.value.hits(batch.column("text"))
            if again:
                ranges = [a + [(h["start"], h["end"]) for h in b] for a, b in zip(ranges, batch.column("hits").to_pylist())]
                names = [a.union(b) for a, b in zip(names, batch.column("items").to_pylist())]
            items = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
            if last:
                hit = [int(covered(int(n), *np.array(x).T).sum()) if x else 0 for n, x in zip(counts, ranges)]
                columns = [batch.column("kept"), pa.array(counts), pa.array(hit, pa.int64()), items]
            else:
                hits = [[{"start": a, "end": b} for a, b in x] for x in ranges]
                columns = [batch.column("kept"), batch.column("text"), pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), items]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
    return rows.mapInArrow(run, schema)

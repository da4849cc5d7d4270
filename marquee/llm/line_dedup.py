"""Remove lines that a corpus has already shown, also with a few letters changed.

Segment-partition edit join: a line is cut into one segment more than edits are
allowed, so one segment survives in any line that close.  The segments are an
index; every line also probes it with those of its substrings that can still
match, given the other line's length.  Lines that meet are verified with a
banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.hashing import WORD_BASE, RunHash, mix
from marquee.llm.repeats import DOCUMENT_KEY, with_document_keys
from marquee.llm.storage import materialized
from marquee.llm.texts import let

#: Lines that share a segment are compared in blocks of about this many, so no task holds a whole frequent segment.
BLOCK = 1024

#: Lines of nothing else are blank; the characters that ``\s`` means in Spark.
SPACES = " \t\r\v\f"


def line_hash(line: str) -> int:
    """A signed 64-bit hash that stands for the line."""
    return xxhash.xxh3_64_intdigest(line) - 2**63


def segment(sizes: np.ndarray, i: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``i`` of ``distance`` + 1 in lines of these sizes; the longer ones are last."""
    short, longer = np.divmod(sizes, distance + 1)
    ahead = i - (distance + 1 - longer)
    return i * short + np.maximum(ahead, 0), short + (ahead >= 0)


def join_keys(lines: Sequence[str], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which each line meets every line within ``distance`` edits, and the lines' numbers.

    Those of its own segments, and those with which it probes the segments of
    lines up to ``distance`` shorter.  A substring is tried only where no more
    edits than allowed are needed before and behind it.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    run = RunHash(mix(letters + np.uint64(1)), WORD_BASE)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    origins = np.cumsum(sizes) - sizes
    numbers, keys = [], []
    for shorter in range(distance + 1):
        for i in range(distance + 1):
            start, length = segment(sizes - shorter, i, distance)
            segment_key = mix(((sizes - shorter) * (distance + 1) + i).astype(np.uint64))
            for shift in range(max(-i, shorter - (distance - i)), min(i, shorter + distance - i) + 1):
                fits = np.flatnonzero((length > 0) & (start + shift >= 0) & (start + shift + length <= sizes))
                at = (origins + start + shift)[fits]
                numbers.append(fits)
                keys.append(run(at, at + length[fits]) ^ segment_key[fits])
    return np.concatenate(keys).view(np.int64), np.concatenate(numbers)


def within_edits(a: str, b: str, distance: int) -> bool:
    """Whether at most ``distance`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Each letter of ``b`` updates the band of the distance table around the
    diagonal, held as bits: one set of reachable diagonals per number of edits.
    """
    if abs(len(a) - len(b)) > distance:
        return False
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << (i + 1)
    # Bit i of reached[k]: the first i letters of a become those read of b with k edits at most.
    reached = [(1 << (k + 1)) - 1 for k in range(distance + 1)]
    for j, letter in enumerate(b, 1):
        same = places.get(letter, 0)
        band = ((1 << (2 * distance + 1)) - 1) << max(j - distance, 0)
        before, reached = reached, []
        for k, row in enumerate(before):
            now = (row << 1) & same
            if k:
                now |= before[k - 1] | before[k - 1] << 1 | reached[k - 1] << 1
            reached.append(now & band)
        if not any(reached):
            return False
    return bool(reached[distance] >> len(a) & 1)


def _lines(documents: DataFrame, columns, schema: str) -> DataFrame:
    """Rows made of each batch's texts: ``columns(texts, id_keys, text_keys)`` yields them as tuples of columns."""
    fields = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in columns(*(batch.column(k).to_pylist() for k in ("text", *DOCUMENT_KEY))):
                kinds = [pa.int32() if f.dataType == T.IntegerType() else pa.int64() for f in fields]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], fields.names)
    return documents.select("text", *DOCUMENT_KEY).mapInArrow(run, fields)


def _met_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(w["line"], lines[w["place"]]) for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist())
                for lines in [text.split("\n")] for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["line", "words"])


def _verify(distance: int):
    """Compare the different lines of each tile; letter counts rule most pairs out at once."""
    def pairs(across: bool, ids: list[int], lines: list[str], blocks: list[int]) -> Iterator[tuple[int, int]]:
        counts = np.array([np.bincount(np.frombuffer(line.encode(), np.uint8) & 63, minlength=64) for line in lines], np.int32)
        block = np.array(blocks)
        for lag in range(1, len(ids)):
            # An edit changes one letter, of up to four bytes, for another.
            close = np.abs(counts[lag:] - counts[:-lag]).sum(axis=1) <= 8 * distance
            for k in np.flatnonzero(close & ((block[lag:] != block[:-lag]) == across)).tolist():
                if within_edits(lines[k], lines[k + lag], distance):
                    yield ids[k], ids[k + lag]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in ("key", "low", "high", "line", "words", "block"))))
        for (_, low, high), tile in groupby(rows, itemgetter(0, 1, 2)):
            _, _, _, ids, lines, blocks = zip(*tile)
            found = list(pairs(low != high, ids, lines, blocks)) if len(ids) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["a", "b"])
    return run


def _tiles(met: DataFrame) -> DataFrame:
    """Deal the lines of each key into blocks, and every two blocks (and each by itself) into a tile of bounded size."""
    block, other = F.pmod("line", "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return met.select("*", block.alias("block"), other.alias("other")).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "line", "words", "block")


def remove_repeated_lines(documents: DataFrame, distance: int = 2, min_chars: int = 16, similar_chars: int = 16,
                          keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    r"""Drop every line that equals an earlier one or is within ``distance`` edits of one.

    ``documents`` has ``doc_id`` and ``text`` (null: no lines).  Lines end at
    ``\n`` and are compared unchanged; those under ``similar_chars`` characters only
    go as exact copies.  Those under ``min_chars`` are common in any text, so they
    only go where no longer line of the document stays: a copied document leaves
    nothing but blank lines.  Earlier means in a document with a smaller ``doc_id``
    (null ids first, equal ids by a hash of the text) or further up in the same
    one; equal rows are at the same place and don't repeat each other.  Returns
    ``keep`` with ``n_lines``, ``n_copies`` and ``n_similar`` (lines dropped as
    exact or as changed copies), ``n_links`` (different lines close to this
    document's), ``seen_in`` (sorted ids of the documents that had the lines
    first) and ``kept``, the text of the other lines (null stays null), one row
    per input row.
    """
    keyed = with_document_keys(documents)

    def occurrences(texts, ids, keys):
        rows = []
        for text, id_key, text_key in zip(texts, ids, keys):
            own = text.split("\n")
            longer = sum(len(line) >= min_chars for line in own)
            rows += [(line_hash(line), id_key, text_key, place, None if len(line) >= min_chars else longer)
                     for place, line in enumerate(own) if len(line) >= min_chars or line.strip(SPACES)]
        if rows:
            yield zip(*rows)

    def keys_of(texts, ids, keys):
        different = list({line for text in texts for line in text.split("\n") if len(line) >= similar_chars})
        for first in range(0, len(different), 512):
            some = different[first : first + 512]
            found, numbers = join_keys(some, distance)
            yield found, np.array([line_hash(line) for line in some], np.int64)[numbers]

    # longer: for a line under min_chars, how many lines of its document are not.
    lines = materialized(_lines(keyed, occurrences, "line long, id_key long, text_key long, place int, longer int"), "lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct(*DOCUMENT_KEY, "place")).alias("first"), F.count("*").alias("times"))
    by_key = Window.partitionBy("key")
    met = materialized(
        _lines(keyed, keys_of, "key long, line long")
        .withColumn("several", F.min("line").over(by_key) != F.max("line").over(by_key))
        .withColumn("blocks", F.ceil(F.count("*").over(by_key) / BLOCK))
        .filter("several").select("key", "line", "blocks").distinct(), "similar-lines")
    wanted = firsts.join(met.select("line").distinct(), "line").select("first.*", "line").groupBy(*DOCUMENT_KEY).agg(F.collect_list(F.struct("line", "place")).alias("wanted"))
    texts = keyed.join(wanted, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY).select("text", "wanted").mapInArrow(_met_texts, "line long, words string")
    tile = ["key", "low", "high"]
    grouped = _tiles(met.join(texts, "line")).repartition(*tile).sortWithinPartitions(*tile, "line")
    pairs = grouped.mapInArrow(_verify(distance), "a long, b long").distinct()
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialized(pairs.select(F.explode(both).alias("link")).select("link.*"), "line-links")

    linked = links.join(firsts.select(F.col("line").alias("b"), "first"), "b").groupBy(F.col("a").alias("line")).agg(
        F.count("*").alias("links"), F.min("first").alias("other"))
    here = F.struct(*DOCUMENT_KEY, "place")
    # Written first, so that Spark can split the join where a short line is very frequent.
    met_again = materialized(firsts.join(linked, "line", "left").filter("times > 1 or links > 0"), "lines-met-again")
    judged = lines.join(met_again, "line").select(
        *DOCUMENT_KEY, "place", "longer", F.coalesce("links", F.lit(0)).alias("links"), (F.col("first") < here).alias("copy"),
        F.coalesce(F.col("other") < F.col("first"), F.lit(False)).alias("similar"), F.least("first", "other")["id_key"].alias("source"))
    gone = F.col("copy") | F.col("similar")
    longer_gone = F.count_if(gone & F.col("longer").isNull()).over(Window.partitionBy(*DOCUMENT_KEY))
    changed = judged.filter(gone | (F.col("links") > 0)).distinct().withColumn("longer_gone", longer_gone)
    changes = changed.filter("longer is null or longer = longer_gone").groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.when(gone, F.col("place"))).alias("dropped"), F.count_if("copy").alias("n_copies"), F.count_if(~F.col("copy") & F.col("similar")).alias("n_similar"),
        F.sum("links").alias("n_links"), F.array_sort(F.collect_set(F.when(gone & (F.col("source") > -(2**63)), F.col("source")))).alias("seen_in"))
    own = with_document_keys(documents, F.struct(*keep).alias("kept_columns"), F.col("text").isNull().alias("none"))
    split = F.split("text", "\n")
    kept_places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "dropped")
    rest = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        let(split, lambda own: F.array_join(F.transform(kept_places, lambda place: F.get(own, place)), "\n")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return own.join(changes, DOCUMENT_KEY, "left").select(
        "kept_columns.*", F.when(F.col("none"), 0).otherwise(F.size(split)).cast("long").alias("n_lines"), zero("n_copies"), zero("n_similar"), zero("n_links"),
        F.coalesce("seen_in", F.array().cast("array<long>")).alias("seen_in"), F.when(~F.col("none"), rest).alias("kept"))

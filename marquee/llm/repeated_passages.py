"""Remove passages that a corpus has already shown once, keeping the first.

Every window of a text chooses one short anchor by winnowing, so passages that
share enough words share an anchor; texts meet on those anchors.  Where an
anchor meets different surroundings, matches are extended from it word by word
to the left and to the right, for all its places at once: places that agree on
the words so far stay in one class.  Matches that reach the threshold length
are the maximal repeats, which are removed from all places but the first.
Anchors with very many places aren't extended in memory; Spark compares their
windows by content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.hashing import WORD_BASE, RunHash, anchored_runs, byte_hash, text_chunks, whole_windows, word_spans
from marquee.llm.repeats import (
    DOCUMENT_KEY, RUNS, compare_runs, covered, run_batch, runs_of, stretches_by_document, with_document_keys,
)
from marquee.llm.storage import materialized

#: ASCII space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

SURROUNDINGS = "seed long, id_key long, text_key long, start int, windows int, anchor int, around binary"
SURROUNDINGS_NAMES = [x.split()[0] for x in SURROUNDINGS.split(", ")]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[RunHash, np.ndarray]:
    """Hashes of word runs, and the number of the first word of each text."""
    starts, ends = word_spans(data, offsets, WHITE_SPACE)
    return RunHash(byte_hash(data)(starts, ends), WORD_BASE), np.searchsorted(starts, offsets)


def _seeds(length: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                hashed, words = _words(data, offsets)
                start, windows, anchor = anchored_runs(whole_windows(words, length), hashed.windows(seed), length - seed + 1)
                document = np.searchsorted(words, start, "right") - 1
                parts.append((hashed(anchor, anchor + seed), hashed(start, start + windows - 1 + length),
                              document + first, start - words[document], windows, anchor - start))
            if parts:
                yield run_batch(parts, *(batch.column(k).to_numpy() for k in DOCUMENT_KEY), ties_stay=True)
    return rows


def _open_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For every group of texts in a batch: the batch, hashes of its words, and document number, first word (in the
    group and in its text), windows and anchor of its stretches."""
    for batch in batches:
        document, start, windows, anchor = runs_of(batch)
        for first, data, offsets in text_chunks(batch.column("text")):
            own = slice(*np.searchsorted(document, [first, first + len(offsets) - 1]))
            if own.start < own.stop:
                hashed, words = _words(data, offsets)
                yield batch, hashed, document[own], words[document[own] - first] + start[own], start[own], windows[own], anchor[own]


def _surroundings(length: int, seed: int):
    """The anchor of every open stretch with the words around it, nearest first, as far as the stretch goes."""
    reach = np.arange(length - seed)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashed, document, at, start, windows, anchor in _open_stretches(batches):
            words, place = hashed.windows(1), (at + anchor)[:, None]
            left = np.where(reach < anchor[:, None], words[np.maximum(place - 1 - reach, 0)], 0)
            after = (windows - 1 + length - anchor - seed)[:, None]
            right = np.where(reach < after, words[np.minimum(place + seed + reach, len(words) - 1)], 0)
            around = [row.tobytes() for row in np.hstack([left, right]).astype(np.uint64)]
            keys = [batch.column(k).to_numpy()[document] for k in DOCUMENT_KEY]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed(at + anchor, at + anchor + seed).view(np.int64)), *map(pa.array, keys),
                 *(pa.array(x.astype(np.int32)) for x in (start, windows, anchor)), pa.array(around, pa.binary())],
                SURROUNDINGS_NAMES)
    return rows


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut rows sorted by ``key`` into tables that hold all rows of each of their keys."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            keys = table[key].to_numpy()
            last = int(np.argmax(keys == keys[-1]))
            if last:
                yield table.slice(0, last)
            held = table.slice(last)
    if held:
        yield held


def _classes(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend matches word by word: places with equal numbers in column k agree on their seed and the k nearest words."""
    order = np.lexsort((*words.T[::-1], seeds))
    ranked = np.column_stack([seeds.view(np.uint64), words])[order]
    differ = np.ones(ranked.shape, np.bool_)
    np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1, out=differ[1:])
    classes = np.empty(ranked.shape, np.int64)
    classes[order] = np.cumsum(differ, axis=0)
    return classes


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats around each anchor that started earlier elsewhere, as runs of repeated windows."""
    for table in _whole_groups(batches, "seed"):
        seeds, ids, texts, start, windows, anchor = (table[k].to_numpy() for k in SURROUNDINGS_NAMES[:-1])
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint64).reshape(len(seeds), -1)
        place = start + anchor
        order = np.lexsort((place, texts, ids))
        seeds, ids, texts, place, windows, anchor, around = (x[order] for x in (seeds, ids, texts, place, windows, anchor, around))
        later = np.ones(len(order), np.int64)  # equal rows stand at the same place
        later[1:] = (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]) | (place[1:] != place[:-1])
        rank = np.cumsum(later)

        reach = around.shape[1] // 2
        left, right = _classes(seeds, around[:, :reach]), _classes(seeds, around[:, reach:])
        repeated = np.zeros((len(order), reach + 3), np.int8)  # by words left of the anchor, with a margin on both sides
        for words in range(reach + 1):
            own = np.flatnonzero((words <= anchor) & (words > anchor - windows))
            alike = left[own, words] * (len(order) + 1) + right[own, reach - words]
            _, first, member = np.unique(alike, return_index=True, return_inverse=True)
            repeated[own, words + 1] = rank[own] > rank[own][first][member]
        edges = np.diff(repeated, axis=1)
        (row, least), (_, most) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(texts[row]), pa.array((place[row] - most + 1).astype(np.int32)),
             pa.array((most - least).astype(np.int32)), pa.array((most - 1).astype(np.int32))],
            [*DOCUMENT_KEY, "start", "windows", "anchor"])


def _windows(length: int):
    """Every full-length window of the open stretches."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashed, document, at, start, windows, _ in _open_stretches(batches):
            run = np.repeat(np.arange(len(windows)), windows)
            step = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
            content = hashed(at[run] + step, at[run] + step + length)
            part = (content, content, document[run], start[run] + step, np.ones_like(run), np.zeros_like(run))
            yield run_batch([part], *(batch.column(k).to_numpy() for k in DOCUMENT_KEY), ties_stay=True)
    return rows


def _remove(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, start, windows, _ = runs_of(batch)
            limits = np.searchsorted(document, np.arange(batch.num_rows + 1))
            texts = batch.column("text").cast(pa.binary())
            counts, removed, kept = [], [], []
            for i in range(batch.num_rows):
                words, own = texts[i].as_py().split(), slice(limits[i], limits[i + 1])
                counts.append(len(words))
                if own.start < own.stop:
                    gone = covered(len(words), start[own], start[own] + windows[own] - 1 + length)
                    words = [words[k] for k in np.flatnonzero(~gone).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )
    return rows


def remove_repeated_passages(documents: DataFrame, length: int = 20, seed: int = 6) -> DataFrame:
    """Cut out each word covered by a ``length``-word window whose words also start earlier.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are parted by ASCII white space and compared unchanged; a null text has
    none.  Earlier means in a document with a smaller ``doc_id`` (null ids come
    first, documents with equal ids are ordered by a hash of their text), or
    further ahead in the same one.  Equal rows stand at the same place, so
    neither repeats the other.  Windows are judged on the input.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.
    """
    keyed = with_document_keys(documents)
    found = materialized(compare_runs(keyed.mapInArrow(_seeds(length, seed), RUNS), first_stays=True), "repeated-passages")
    reread = lambda which: keyed.join(stretches_by_document(found.filter("open").filter(which).distinct()), DOCUMENT_KEY)
    around = reread("not frequent").mapInArrow(_surroundings(length, seed), SURROUNDINGS)
    spans = "id_key long, text_key long, start int, windows int, anchor int"
    extended = around.repartition("seed").sortWithinPartitions("seed").mapInArrow(_extend, spans)
    compared = compare_runs(reread("frequent").mapInArrow(_windows(length), RUNS), first_stays=True, single=True)
    repeats = found.unionByName(compared).filter("repeated").select(extended.columns).unionByName(extended)
    texts = keyed.join(stretches_by_document(repeats), DOCUMENT_KEY, "left")
    return texts.mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept string")

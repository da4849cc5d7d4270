"""Remove every byte run that occurs more than once in a corpus.

Windows of ``length`` bytes are grouped by hashed parts of them, here called
digits, from coarse to fine, and leave as soon as a digit is their own.  After
the last digit the equal groups are exactly the repeated windows.  Windows are
grouped only, never put in order.

Digits are chosen so that neighbouring windows share them and travel as one
row: the first digit is the window's anchor, the smallest of its short byte
runs by hash; the second is the part common to a block of neighbouring
windows around that anchor; the last is the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import anchored_runs, byte_hash, text_chunks, whole_windows
from marquee.llm.repeats import (
    DOCUMENT_KEY, RUNS, compare_runs, covered, run_batch, runs_of, stretches_by_document, with_document_keys,
)
from marquee.llm.storage import materialized


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(name).to_numpy() for name in DOCUMENT_KEY)


def _first_digit(length: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                hashed = byte_hash(data)
                start, windows, anchor = anchored_runs(whole_windows(offsets, length), hashed.windows(seed), length - seed + 1)
                document = np.searchsorted(offsets, start, "right") - 1
                parts.append((hashed(anchor, anchor + seed), hashed(start, start + windows - 1 + length),
                              document + first, start - offsets[document], windows, anchor - start))
            if parts:
                yield run_batch(parts, *_keys(batch), ties_stay=False)
    return rows


def _next_digit(length: int, block: int):
    """Split open stretches into blocks of at most ``block`` windows, counted from the anchor."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, start, windows, anchor = runs_of(batch)
            order = np.argsort(document, kind="stable")
            document, start, windows, anchor = (x[order] for x in (document, start, windows, anchor))
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                own = slice(*np.searchsorted(document, [first, first + len(offsets) - 1]))
                if own.start == own.stop:
                    continue
                hashed = byte_hash(data)
                text, begin, count, reach = document[own], start[own], windows[own], anchor[own]
                # A window starts `reach - i` bytes before the anchor; blocks end at multiples of `block` there.
                low, high = (reach - count + 1) // block, reach // block
                pieces = high - low + 1
                run = np.repeat(np.arange(len(begin)), pieces)
                number = high[run] - (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                at = begin[run] + reach[run]  # the anchor
                piece = np.maximum(begin[run], at - number * block - block + 1)
                last = np.minimum((begin + count - 1)[run], at - number * block)
                base = offsets[text[run] - first]
                common = hashed(base + at - number * block, base + at - number * block - block + 1 + length)
                parts.append((common, hashed(base + piece, base + last + length), text[run], piece, last - piece + 1, at - piece))
            if parts:
                yield run_batch(parts, *_keys(batch), ties_stay=False)
    return rows


def _remove(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, start, windows, _ = runs_of(batch)
            limits = np.searchsorted(document, np.arange(batch.num_rows + 1))
            texts = batch.column("text").cast(pa.binary())
            sizes, removed, spans, kept = [], [], [], []
            for i in range(batch.num_rows):
                text, own = texts[i].as_py(), slice(limits[i], limits[i + 1])
                gone = covered(len(text), start[own], start[own] + windows[own] - 1 + length) if own.start < own.stop else np.zeros(0, np.bool_)
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] > gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if len(gone) else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
    return rows


def remove_repeated_bytes(documents: DataFrame, length: int = 200, seed: int = 40, block: int = 20) -> DataFrame:
    """Cut out each byte covered by a ``length``-byte string that also starts anywhere else.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Texts
    are taken as UTF-8; a null text is empty.  Matches never cross documents,
    may overlap, and are judged on the input.  Equal rows are documents of their
    own, so each repeats the other.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes (which may end inside a character).
    """
    keyed = with_document_keys(documents)
    found = materialized(compare_runs(keyed.mapInArrow(_first_digit(length, seed), RUNS), first_stays=False), "repeated-bytes")
    blocks = compare_runs(_reread(keyed, found).mapInArrow(_next_digit(length, block), RUNS), first_stays=False)
    windows = compare_runs(_reread(keyed, blocks).mapInArrow(_next_digit(length, 1), RUNS), first_stays=False, single=True)
    spans = found.unionByName(blocks).unionByName(windows).filter("repeated")
    texts = keyed.join(stretches_by_document(spans), DOCUMENT_KEY, "left")
    return texts.mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _reread(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The texts with open stretches; equal rows need no second look, as they cover each other."""
    return keyed.join(stretches_by_document(found.filter("open")), DOCUMENT_KEY)

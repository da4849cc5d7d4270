"""Group spelling variants: words one letter apart, each traced back to its usual form.

A word is a point: how often it has each letter.  Inserting, deleting or
replacing one letter moves the point by one letter or swaps two, so it stays
within a distance of two.  Words are searched with k-d trees over these points,
for every length against the same and the next smaller length; boxes that no
single edit can reach are pruned, and the letter order of what is left is
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import materialized

#: A-Z to a-z, all other bytes unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Letters are counted by their last five bits: the letters a to z apart, those with accents with some of them.
KINDS = 32

#: Words in a leaf of a tree, unless more have equal points.
LEAF = 128

#: About as many words are searched together, in one box of the uppermost splits.
CELL = 32_768

#: Words at most whose points choose the uppermost splits; all words are searched, whatever the sample.
SAMPLE = 262_144


def word_counts(documents: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_letters`` letters and how often the texts have them (``word``, ``n``).

    A word is a maximal run of a-z and the letters from U+00C0 to U+00FF; A-Z count as a-z.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                counts.update(pattern.findall((text.as_py() or b"").translate(LOWER).decode()))
                if len(counts) > 500_000:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words, one after the other, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.fromiter(map(len, words), np.int64, len(words))


def points(words: list[str]) -> np.ndarray:
    """How often each word has each kind of letter, one row per word."""
    letters, sizes = _letters(words)
    cells = np.repeat(np.arange(len(words)) * KINDS, sizes) + (letters & (KINDS - 1))
    return np.bincount(cells, minlength=len(words) * KINDS).reshape(-1, KINDS).astype(np.float32)


def _best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Letter with the widest range and a limit near the median that leaves points on both sides, if they differ."""
    least, most = points.min(axis=0), points.max(axis=0)
    widest = int(np.argmax(most - least))
    if least[widest] == most[widest]:
        return None
    return widest, float(min(np.floor(np.median(points[:, widest])), most[widest] - 1))


class _Coming:
    """Probes that enter a box, with the letters that they have too many and too few for it."""

    def __init__(self, columns: np.ndarray, more: int):
        self.columns, self.more = columns, more
        self.probes = np.arange(columns.shape[1])
        self.above = self.below = np.zeros(columns.shape[1], np.float32)
        self.low, self.high = np.full(KINDS, -np.inf), np.full(KINDS, np.inf)

    def half(self, letter: int, limit: float, upper: bool) -> _Coming:
        """Those that also enter the lower half, up to ``limit`` of the letter, or the upper one."""
        at, other = self.columns[letter][self.probes], object.__new__(_Coming)
        other.__dict__.update(self.__dict__)
        if upper:
            below = self.below + np.maximum(limit + 1 - at, 0) - np.maximum(self.low[letter] - at, 0)
            near, other.low = below <= self.more, self.low.copy()
            other.low[letter] = limit + 1
            other.above, other.below = self.above[near], below[near]
        else:
            above = self.above + np.maximum(at - limit, 0) - np.maximum(at - self.high[letter], 0)
            near, other.high = above <= 1, self.high.copy()
            other.high[letter] = limit
            other.above, other.below = above[near], self.below[near]
        other.probes = self.probes[near]
        return other


def near_points(index: np.ndarray, probes: np.ndarray, more: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the probes and the index points that a single edit may join.

    An edit takes one letter away and brings ``more`` letters.  A k-d tree over the
    index is built on the way down, and all probes descend together; a probe
    leaves where a box is further away than one edit.
    """
    one = np.ones(KINDS, np.float32)
    squares, index_squares = (probes * probes) @ one, (index * index) @ one
    stack = [(np.arange(len(index)), _Coming(np.ascontiguousarray(probes.T), more))]
    while stack:
        inside, coming = stack.pop()
        if not len(inside) or not len(coming.probes):
            continue
        own = index[inside]
        split = _best_split(own) if len(inside) > LEAF else None
        if split:
            lower = own[:, split[0]] <= split[1]
            stack += [(inside[lower], coming.half(*split, upper=False)), (inside[~lower], coming.half(*split, upper=True))]
            continue
        least, most = own.min(axis=0), own.max(axis=0)
        for first in range(0, len(coming.probes), 4096):  # bounds the table of distances
            some = coming.probes[first : first + 4096]
            some = some[(np.maximum(probes[some] - most, 0) @ one <= 1) & (np.maximum(least - probes[some], 0) @ one <= more)]
            for start in range(0, len(own), 1024):
                apart = probes[some] @ own[start : start + 1024].T
                apart *= -2
                apart += index_squares[inside[start : start + 1024]]
                a, b = np.nonzero(apart <= (1 + more - squares[some])[:, None])
                yield some[a], inside[start + b]


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Flags the rows of code points that differ by one replaced or, if widths differ, one deleted letter."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(longer[:, :-1] == shorter, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= shorter.shape[1]


def upper_splits(words: list[str], cell: float) -> dict[int, tuple | None]:
    """For each length the uppermost splits, (letter, limit, lower half, upper half), down to ``cell`` sampled words."""
    def grow(own: np.ndarray) -> tuple | None:
        split = _best_split(own) if len(own) > max(cell, 1) else None
        if split:
            lower = own[:, split[0]] <= split[1]
            return *split, grow(own[lower]), grow(own[~lower])
        return None

    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    return {length: grow(points(some)) for length, some in by_length.items()}


def _cells(splits: tuple | None, coming: _Coming) -> Iterator[tuple[int, np.ndarray]]:
    """Number of every cell that probes enter, and those probes."""
    stack = [(1, splits, coming)]
    while stack:
        cell, splits, coming = stack.pop()
        if splits is None:
            yield cell, coming.probes
        elif len(coming.probes):
            stack += [(2 * cell + upper, splits[2 + upper], coming.half(*splits[:2], upper=bool(upper))) for upper in (0, 1)]


def _own_cells(splits: tuple | None, columns: np.ndarray) -> np.ndarray:
    """Number of the cell that each point lies in."""
    cells, stack = np.zeros(columns.shape[1], np.int64), [(1, splits, np.arange(columns.shape[1]))]
    while stack:
        cell, splits, own = stack.pop()
        if splits is None:
            cells[own] = cell
        else:
            upper = columns[splits[0]][own] > splits[1]
            stack += [(2 * cell, splits[2], own[~upper]), (2 * cell + 1, splits[3], own[upper])]
    return cells


PLACED = "length int, cell long, own boolean, word string, n long"


def _placed(trees: dict[int, tuple | None], probing: bool):
    """Every word in its own cell and, if ``probing``, in all others where it may have a near word."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            counts = batch.column("n").to_numpy()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(sizes).tolist():
                here = np.flatnonzero(sizes == length)
                columns = np.ascontiguousarray(points(words[here].tolist()).T)
                own = _own_cells(trees.get(length), columns)
                found = [(length, own, np.arange(len(here)), True)]
                for size, more in ((length, 1), (length - 1, 0)) if probing else ():
                    for cell, near in _cells(trees.get(size), _Coming(columns, more)):
                        near = near[own[near] != cell] if size == length else near
                        found.append((size, np.full(len(near), cell), near, False))
                rows = np.concatenate([near for _, _, near, _ in found])
                parts = [len(near) for _, _, near, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([size for size, *_ in found], parts), pa.int32()), pa.array(np.concatenate([cell for _, cell, *_ in found])),
                    pa.array(np.repeat([own for *_, own in found], parts)), pa.array(words[here][rows], pa.string()), pa.array(counts[here][rows])], [c.split()[0] for c in PLACED.split(", ")])
    return place


NEAR = "word string, n_near long, other string, other_n long"


def _near_words(placed: pa.Table) -> pa.Table:
    """How many near words each word of one cell has there, and the most frequent of them."""
    words = np.array(placed.column("word").to_pylist(), object)
    order = np.argsort(words, kind="stable")  # by code point
    words, counts = words[order], placed.column("n").to_numpy()[order]
    own = np.flatnonzero(placed.column("own").to_numpy()[order])
    length = placed.column("length")[0].as_py()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    index = points(words[own].tolist()) if len(own) else np.zeros((0, KINDS), np.float32)
    codes = _letters(words[own].tolist())[0].reshape(-1, length)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for more in (1, 0):
        probing = np.flatnonzero(sizes == length + 1 - more)
        if not len(probing) or not len(own):
            continue
        letters = _letters(words[probing].tolist())[0].reshape(len(probing), -1)
        for a, b in near_points(index, points(words[probing].tolist()), more):
            near = one_edit_apart(letters[a], codes[b])
            a, b = probing[a[near]], own[b[near]]
            # Words of equal length find each other; longer ones find the shorter for both.
            left += [a] if more else [a, b]
            right += [b] if more else [b, a]
    word, other = np.concatenate(left), np.concatenate(right)
    order = np.lexsort((other, -counts[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(word) else np.zeros(0, np.int64)
    return pa.Table.from_arrays([
        pa.array(words[word[first]], pa.string()), pa.array(np.diff(np.append(first, len(word)))),
        pa.array(words[other[first]], pa.string()), pa.array(counts[other[first]])], [c.split()[0] for c in NEAR.split(", ")])


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """For every word with near ones: their number ``n_near`` and the most frequent, ``other`` with ``other_n``.

    ``words`` has distinct ``word`` and ``n``.  Near words differ by one inserted, deleted
    or replaced letter; of equally frequent ones the first in code-point order is taken.
    """
    total = words.count()
    share = min(1.0, SAMPLE / max(total, 1))
    trees = upper_splits([r.word for r in words.select("word").sample(0.95 * share if share < 1 else 1.0, seed=1).collect()], cell * share)
    key = ["length", "cell"]
    # A cell with far more words than planned, as many with the same letters, is dealt to several tasks.
    sizes = words.mapInArrow(_placed(trees, probing=False), PLACED).groupBy(*key).agg(F.ceil(F.count("*") / (2 * cell)).alias("parts"))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = words.mapInArrow(_placed(trees, probing=True), PLACED).join(sizes, key).select("*", part.alias("part")).withColumn(
        "own", F.col("own") & (F.col("part") == F.pmod(F.xxhash64("word"), "parts"))).drop("parts")
    found = dealt.groupBy(*key, "part").applyInArrow(_near_words, NEAR)
    best = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.other").alias("other"), (-F.col("best.rarity")).alias("other_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, ``root``.

    Every round doubles the steps done, and forms grow in frequency, so a few rounds are enough.
    """
    roots = materialized(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialized(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every frequent word of the texts with its usual form.

    ``documents`` has ``text`` (null: no words); other columns are ignored, and repeated
    rows count each time.  See :func:`word_counts` for what a word is.  Its ``form``
    is its most frequent near word if that is at least ``ratio`` times as frequent,
    else null.  Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``, the last word
    reached from form to form, or the word itself.
    """
    words = materialized(word_counts(documents, min_letters, min_count), "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("other_n") >= ratio * F.col("n")
    judged = materialized(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("other")).alias("form"),
                                      F.when(usual, F.col("other_n")).alias("form_n")), "near-words")
    roots = last_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

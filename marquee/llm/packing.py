"""Pack tokenised documents into fixed-length training sequences of even cost.

Attention makes a piece of n tokens cost a linear plus a quadratic part.
Pieces go in descending order to the sequence of lowest cost that still has
room, so sequences take about equally long to train on; a piece that fits
nowhere is cut.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = np.zeros(1, "<u4").tobytes()

#: How byte-level vocabularies of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The bytes that such vocabularies write as the character of the same number; the others follow from 256 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

#: The fast encoder's pattern can't match runs of white space much longer than this.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


class TokenIds:
    """Ids of texts as little-endian unsigned 32-bit integers, equal to those of the tokenizer in the file.

    ``tiktoken`` encodes with the same vocabulary several times as fast.  The few
    texts with special tokens or very long runs of white space take the slower way.
    Raises ``ValueError`` for vocabularies that the fast way would read differently.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        layout = json.loads(self._tokenizer.to_str())
        vocabulary = {token: i for token, i in layout["model"]["vocab"].items() if token not in self._special}
        merged = [vocabulary["".join(pair).replace(" ", "")] for pair in layout["model"]["merges"]]
        cut = layout["pre_tokenizer"] or {}
        if layout["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level vocabulary with ids in the order of its merges")
        others = [b for b in range(256) if b not in PLAIN_BYTES]
        byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self._fast = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        if _LONG_SPACE.search(text) or any(token in text for token in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def token_ids(tokenizer: str) -> TokenIds:
    """The encoder of a vocabulary, built once in each worker."""
    return TokenIds(tokenizer)


def fill_sequences(lengths: list[int], size: int, quadratic: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place pieces of less than ``size`` tokens; returns (piece, start, length, sequence, offset) and the number of sequences.

    Sequences of ``size`` take all but the rest of the tokens; that goes to
    shorter ones whose lengths are powers of two.  All are filled to the end.
    """
    total = sum(lengths)
    rest = total % size
    capacity = np.array([size] * (total // size) + [1 << b for b in range(rest.bit_length()) if rest >> b & 1], np.int64)
    room, cost = capacity.copy(), np.zeros(len(capacity))
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        start = 0
        while start < lengths[piece]:
            left = lengths[piece] - start
            fits = np.where(room >= left, cost, np.inf)
            sequence = int(fits.argmin())
            if fits[sequence] == np.inf:
                sequence = int(room.argmax())
            length = min(left, int(room[sequence]))
            placed.append((piece, start, length, sequence, int(capacity[sequence] - room[sequence])))
            room[sequence] -= length
            cost[sequence] += length + quadratic * length * length
            start += length
    return placed, len(capacity)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, quadratic: float = 1 / 1024, pool: int = 1_000_000) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``size`` tokens.

    ``documents`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored.  ``tokenizer`` is the path of a byte-level vocabulary that every
    executor can read; id 0 ends each document.  Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` (with the end), ``sequence_id``, ``offset`` (from the start of
    the sequence) and ``ids`` (little-endian unsigned 32-bit).  A document's
    pieces cover each id once.

    Every task packs what it reads, in pools of about ``pool`` tokens, so
    nothing is shuffled.  Whole multiples of ``size`` in a document are
    sequences of their own.  ``quadratic`` weighs the quadratic cost.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of pieces shorter than a sequence
        done: list[tuple] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence, tokens
            placed, used = fill_sequences([len(ids) // 4 for _, _, ids, _ in waiting], size, quadratic)
            for piece, start, length, sequence, offset in placed:
                doc_id, before, ids, count = waiting[piece]
                done.append((doc_id, before + start, length, count, next_sequence + sequence, offset, ids[4 * start : 4 * (start + length)]))
            next_sequence += used
            columns = list(zip(*done)) or [[]] * len(names)
            waiting.clear()
            done.clear()
            tokens = 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.of(text.as_py()) + END
                count = len(ids) // 4
                whole = count // size * size
                for start in range(0, whole, size):
                    done.append((doc_id, start, size, count, next_sequence, 0, ids[4 * start : 4 * (start + size)]))
                    next_sequence += 1
                if whole < count:
                    waiting.append((doc_id, whole, ids[4 * whole :], count))
                tokens += count
                if tokens >= pool:
                    yield packed()
        yield packed()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(rows, schema)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

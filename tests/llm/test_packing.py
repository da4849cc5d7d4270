import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import TokenIds, default_vocabulary, fill_sequences, pack_documents


def test_ids_equal_those_of_the_tokenizer():
    tokenizer, ids = Tokenizer.from_file(default_vocabulary()), TokenIds(default_vocabulary())
    rnd = random.Random(2)
    parts = ["a", " ", "  ", "\n", "\t", "don't", "'s", "é", "ß", "12", "!?", "\u00a0", "\u2003", "\x1c", "\x85", "中文", "²", "<|endoftext|>", "x y", "\r\n", "😀", "\u200b", "\u180e"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(chr(rnd.choice([rnd.randrange(0x3000), rnd.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(2000)]
    texts += [" " * 2_000_000, "a" + "\n" * 1_000_000 + "b", "x" * 200_000, "=-" * 100_000, " " * 9_999 + "c"]
    for text in texts:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text[:100])


def test_other_kinds_of_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenIds(os.path.join(os.path.dirname(default_vocabulary()), "word_bpe_49k.json"))


def test_sequences_are_full_and_even():
    rnd = random.Random(1)
    lengths = [rnd.randint(1, 1023) for _ in range(900)]
    placed, count = fill_sequences(lengths, 1024, 1 / 1024)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in placed:
        cost[sequence] += length + length * length / 1024
    full = [cost[s] for s in range(sum(lengths) // 1024)]
    assert len(cost) == count and max(full) < 2 * 1024 and np.std(full) / np.mean(full) < 0.2


def test_every_id_lies_in_one_piece(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(["the", "mat", "zyx", "é."]) for _ in range(rnd.choice([0, 5, 300, 3000])))) for i in range(60)]
    rows += [(70, None), (71, ""), (None, "no id")]
    frame = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, ids binary").repartition(3)
    got = pack_documents(frame, default_vocabulary(), pool=20_000).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4
        documents[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(documents[doc_id])
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == ids
        assert {p[2] for p in pieces} == {len(ids)} and len(documents) == len(rows)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert pack_documents(frame.limit(0), default_vocabulary()).count() == 0

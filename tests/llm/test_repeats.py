"""Repeated passages against brute force over small invented texts."""

import random
from collections import defaultdict

import pytest

from marquee.llm import repeats
from marquee.llm.repeated_bytes import remove_repeated_bytes
from marquee.llm.repeated_passages import remove_repeated_passages


@pytest.fixture(params=[1000, 2], autouse=True)
def frequent_from(request, monkeypatch):
    """Also with nearly all seeds counted as frequent."""
    monkeypatch.setattr(repeats, "FREQUENT_FROM", request.param)


def corpus(seed: int) -> list[tuple]:
    """Texts made up for the test: shared passages, copies, near copies, odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 6)))
    passages = [[word() for _ in range(rnd.randint(5, 60))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rnd.randint(0, 5)):
            words += rnd.choice(passages) if rnd.random() < 0.6 else [word() for _ in range(rnd.randint(1, 40))]
        rows.append((i, rnd.choice([" ", "  ", "\n"]).join(words)))
    near = rows[7][1].split()
    for i in range(60, 70):
        if near:
            near[rnd.randrange(len(near))] = word()
        rows.append((i, " ".join(near)))
    rows += [(70, None), (71, ""), (72, " \n "), (73, "x"), (74, "ab " * 300), rows[3], rows[5], (None, rows[4][1]), (8, "zz " + (rows[9][1] or ""))]
    return rows


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 60)])
def test_every_byte_of_a_repeated_string_goes(spark, seed, length):
    rows = corpus(seed)
    texts = [(t or "").encode() for _, t in rows]
    places = defaultdict(list)
    for d, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places[text[i : i + length]].append((d, i))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for d, i in found:
                gone[d].update(range(i, i + length))
    expected = sorted((str(rows[d][0]), len(t), len(gone[d]), sum(i - 1 not in gone[d] for i in gone[d]),
                       bytes(b for i, b in enumerate(t) if i not in gone[d])) for d, t in enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_bytes(frame, length=length, seed=10, block=7).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected
    assert sum(e[2] for e in expected) > 500


@pytest.mark.parametrize("seed,length", [(3, 8), (4, 20)])
def test_words_seen_earlier_go(spark, seed, length):
    rows = [r for r in corpus(seed) if r != (8, None)]
    rows = [r for r in rows if not (r[0] == 8 and r[1].startswith("zz"))]  # one text for each id
    words = [(t or "").encode().split() for _, t in rows]
    order = lambda d: -1 if rows[d][0] is None else rows[d][0]
    first = {}
    for d in sorted(range(len(rows)), key=order):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i : i + length]), (order(d), i))
    expected = []
    for d, w in enumerate(words):
        gone = {k for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < (order(d), i) for k in range(i, i + length)}
        expected.append((str(rows[d][0]), len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(frame, length=length, seed=3).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == sorted(expected)
    assert sum(e[2] for e in expected) > 100


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    frame = spark.createDataFrame([(1, "a b", 5, "k"), (2, None, 6, None)], "doc_id long, text string, id_key long, kept string")
    assert [tuple(r) for r in remove_repeated_passages(frame).orderBy("doc_id").collect()] == [(1, 2, 0, "a b"), (2, 0, 0, "")]
    assert [r.n_bytes for r in remove_repeated_bytes(frame).orderBy("doc_id").collect()] == [3, 0]

import random

import pytest
import xxhash

from marquee.llm import simhash
from marquee.llm.components import component_labels


def brute_groups(ids, values, distance):
    root = list(range(len(ids)))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(ids)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= distance:
                a, b = find(i), find(j)
                root[a] = b
    members = {}
    for i, d in enumerate(ids):
        members.setdefault(find(i), []).append(d)
    return [min((d for d in members[find(i)] if d is not None), default=None) for i in range(len(ids))]


def test_fingerprint_by_definition():
    for text in ["", "  ", "One", "one TWO", "a b c d a b c É", "x " * 50]:
        words = "".join(c.lower() if c.isascii() else c for c in text).split(" ")
        words = [w for w in words if w]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) == expected


def test_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [[rnd.choice(words) for _ in range(rnd.choice([2, 40, 200]))] for _ in range(40)]
    rows = []
    for i in range(160):
        text = list(rnd.choice(texts))
        if rnd.random() < 0.6:
            text[rnd.randrange(len(text))] = rnd.choice(words)
        rows.append((i, " ".join(text), "x"))
    rows += [(500, None, "x"), (501, " ", None), (None, rows[0][1], "x"), (None, "alone in the world", "x"), rows[2], (502, "ONE", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    frame = frame.withColumnRenamed("fingerprint", "group")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.simhash_groups(frame).collect()}
    values = [simhash.fingerprint((t or "").encode(), 3) for _, t, _ in rows]
    found = brute_groups([r[0] for r in rows], values, 3)
    assert got == {(r[0], v - (v >> 63 << 64), g) for r, v, g in zip(rows, values, found)}
    assert len(set(found)) < 150
    stay = simhash.one_of_each_group(frame)
    assert stay.columns == frame.columns
    assert sorted((r.doc_id for r in stay.collect()), key=str) == sorted(set(found), key=str)


@pytest.mark.parametrize("limit", [1024, 8])
def test_large_blocks_are_cut_again_without_loss(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "_GROUP", limit)
    rnd = random.Random(1)
    values = {0}
    while len(values) < 400:
        values.add(rnd.choice(sorted(values)) ^ sum(1 << rnd.randrange(64) for _ in range(rnd.choice([2, 3, 5]))) & (2**64 - 1))
    values = sorted(values)
    masks = simhash.block_masks(3)
    assert all(any((a ^ b) & m == 0 for m in masks) for a in values for b in values if bin(a ^ b).count("1") <= 3)
    import numpy as np
    array = np.array(values, np.uint64)
    forest = simhash._Forest(len(values))
    for mask in masks:
        order = np.argsort(array & np.uint64(mask), kind="stable")
        key = array[order] & np.uint64(mask)
        group = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        simhash._join_close(forest, order, group, array[order], ~mask & (2**64 - 1), 3)
    assert forest.root.tolist() == brute_groups(range(len(values)), values, 3)


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(1000, x) for x in range(1001, 1050)] + [(7, 7), (2001, 2000), (2001, 2000)]
    got = {(r.node, r.label) for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 1000) for i in range(1000, 1050)} | {(2000, 2000), (2001, 2000)}
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

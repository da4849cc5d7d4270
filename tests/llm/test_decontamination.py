import random
import re

from marquee.llm.decontamination import benchmark_overlap


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_hits_match_brute_force(spark):
    rnd = random.Random(3)
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(["The", "cat", "sät", "ON", "a1", "mat", "éé", "dog"]) for _ in range(n))
    items = [(i, text(rnd.choice([1, 3, 4, 9, 30]))) for i in range(12)] + [(20, None), (21, "!!"), (3, "own words here in here now"), (None, "nameless item of its own"), (5, text(8))]
    items.append(items[0])
    documents = [(i, text(rnd.randint(0, 40))) for i in range(60)]
    documents += [(60, None), (61, ""), (62, items[4][1].upper()), (63, "x " + items[3][1] + " y " + items[3][1]), (64, "nameless item of its own"), documents[1]]
    expected = []
    for d, t in documents:
        w, hit, names = words(t), set(), set()
        for i, item in items:
            v = words(item)
            n = min(4, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if n and tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add("" if i is None else str(i))
        expected.append((d, len(w), len(hit), sorted(names)))
    frame = spark.createDataFrame([(*r, 0) for r in documents], "doc_id long, text string, n_hit int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (4_000_000, 300):
        got = benchmark_overlap(frame, benchmark, window=4, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert benchmark_overlap(frame, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert benchmark_overlap(frame.limit(0), benchmark).count() == 0

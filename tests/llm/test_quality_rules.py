import math
import random
from collections import Counter

from pyspark.sql import functions as F

from marquee.llm.quality_rules import binomial_tail, certified_cutoffs, judge_quality, text_signals


def signals(text):
    for c in "\t\n\x0b\x0c\r":
        words = (text or "").replace(c, " ") if c == "\t" else words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    hit = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(hit))


def test_signals_match_brute_force(spark):
    rnd = random.Random(1)
    rows = [(i, "".join(rnd.choice(["a", "b", " ", " ", "\n", "é#", "😀", "\t", "x|", "\xa0"]) for _ in range(rnd.choice([0, 3, 30, 300])))) for i in range(150)]
    rows += [(200, None), (201, "one two three four five " * 20_000), (202, "a b c d e a b c d e"), (203, "\n\n \n")]
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", text_signals(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    assert {tuple(r) for r in got} == {(i, *signals(t)) for i, t in rows}


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (2, 100, 0.05), (30, 5000, 0.01), (900, 100_000, 0.01), (7, 100, 0.05)]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p)) for j in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, exact if k <= n * p else 1.0, rel_tol=1e-6)


def test_cutoffs_hold_the_risk_per_stratum(spark):
    # Good texts of stratum b often have symbols, so only mild symbol cutoffs are safe there; c has too few labels.
    rows = [("a", 0.01)] * 250 + [("b", 0.12 if i % 10 == 0 else 0.01) for i in range(5000)] + [("c", 0.0)] * 50
    good = spark.createDataFrame(rows, "stratum string, symbol_share double").withColumns({n: F.lit(0.0) for n in ("repeat_share", "copied_lines", "word_length")})
    cutoffs = {r.stratum: r.symbol_share_cutoff for r in certified_cutoffs(good, 0.02, 0.95).collect()}
    assert cutoffs == {"a": 0.05, "b": 0.15}


def test_rules_share_the_risk(spark):
    # Each rule alone would reject 1.5 percent of these texts; both together reject too many.
    share = lambda i, k: 1.0 if i % 200 in (k, k + 1, k + 2) else 0.0
    rows = [("a", share(i, 0), share(i, 10)) for i in range(20_000)]
    good = spark.createDataFrame(rows, "stratum string, symbol_share double, repeat_share double").withColumns({n: F.lit(0.0) for n in ("copied_lines", "word_length")})
    found = certified_cutoffs(good, 0.02, 0.95).collect()
    assert [(r.symbol_share_cutoff, r.repeat_share_cutoff) for r in found] == [(0.5, None)]
    assert certified_cutoffs(good, 0.04, 0.95).first().repeat_share_cutoff == 0.08


def test_verdicts_and_odd_rows(spark):
    fine = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    rows = [(i, fine(i), "en") for i in range(2000)] + [(5000, "### " * 3 + fine(1) + " $$$$$$ " * 20, "en"), (5001, None, None), (5001, None, None), (None, fine(3), "xx")]
    documents = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, kept boolean")
    labels = spark.createDataFrame([(i, 1) for i in range(2000)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(documents, labels).collect()}
    assert len(got) == 2003 and got[5000][1] is False and got[5001] == (True, False) and got[None] == (False, True) and got[7] == (False, True)
    assert judge_quality(documents, labels.limit(0)).filter("not kept").count() == 3
    assert judge_quality(documents.limit(0), labels).count() == 0

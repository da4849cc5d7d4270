"""Quality rules whose thresholds come with a guarantee.

Each rule rejects texts in which one measure exceeds a cutoff.  Sets of cutoffs
are tried on labelled documents from the mildest on, and one is used only if an
exact binomial test shows that its rules together reject at most the allowed
share of good documents, in every stratum by itself and with the number of tests
accounted for.  Where labels are too few for that, nothing is rejected.

Everything is expressed in built-in functions, so it runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import materialized
from marquee.llm.texts import let

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Measure of each rule, and its cutoffs from the mildest to the strictest.
RULES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05]),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", [0.18, 0.15, 0.12, 0.1, 0.08]),
    "copied_lines": ("n_dup_lines / greatest(n_words, 1)", [0.2, 0.1, 0.07, 0.05, 0.03]),
    "word_length": ("word_chars / greatest(n_words, 1)", [60.0, 40.0, 30.0, 20.0, 15.0, 12.0]),
}


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found at least twice in ``words``."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(ordered: Column) -> Column:
            hash_at = lambda k: F.get(ordered, k)["h"]
            again = F.filter(ordered, lambda x, k: (F.coalesce(hash_at(k + 1) == x["h"], F.lit(False))) | (F.when(k > 0, hash_at(k - 1) == x["h"]).otherwise(False)))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        def width(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)
        repeats = let(let(placed, positions), width)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, covered))


def text_signals(text: Column) -> Column:
    """Counts of a whole text as a struct; a null text has none.

    Words are parted by ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    return let(F.array_remove(F.split(text, SPACE + "+"), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words"),
    ))


def binomial_tail(successes: Column, trials: Column, p: float) -> Column:
    """P(X <= successes) for X binomial with ``trials`` and ``p``; one where it is no less than about a half."""
    start = trials * math.log1p(-p)

    def add(state: Column, j: Column) -> Column:
        def both(term: Column) -> Column:
            total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
            return F.struct(term.alias("term"), total.alias("total"))
        return let(state["term"] + F.log((trials - j + 1) / j) + math.log(p / (1 - p)), both)

    summed = F.aggregate(F.sequence(F.lit(1).cast("long"), successes), F.struct(start.alias("term"), start.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(successes > trials * p, 1.0).when(successes == 0, F.exp(start)).otherwise(summed)


def rule_sets() -> list[dict[str, float]]:
    """The series of rule sets to test: one rule after another is switched on or made stricter, mildest cutoffs first."""
    series: list[dict[str, float]] = [{}]
    for level in range(max(len(cutoffs) for _, cutoffs in RULES.values())):
        for name, (_, cutoffs) in RULES.items():
            if level < len(cutoffs):
                series.append(series[-1] | {name: cutoffs[level]})
    return series[1:]


def certified_cutoffs(good: DataFrame, risk: float, confidence: float) -> DataFrame:
    """For each ``stratum`` of good documents the cutoffs of the strictest rule set that is safe; null: rule is off.

    With probability ``confidence`` the rules together reject at most the share
    ``risk`` of good documents in every stratum.  What all rules of a set reject
    is tested as one, and sets are tested in a fixed order up to the first
    failure, which needs no further correction; only the doubt is split evenly
    over strata.  So a stratum needs few labels: about 220 for a risk of 2 percent in
    one of four strata.
    """
    series = rule_sets()

    def rejects(rules: dict[str, float]) -> Column:
        return F.greatest(F.lit(False), *(F.col(name) > cutoff for name, cutoff in rules.items()))
    tests = F.array(*(F.sum(rejects(rules).cast("long")) for rules in series))
    counts = materialized(good.groupBy("stratum").agg(F.count("*").alias("n"), tests.alias("rejected")), "rule-tests")
    doubt = (1 - confidence) / max(1, counts.count())
    each = counts.select("stratum", "n", F.posexplode("rejected").alias("order", "rejected"))
    so_far = Window.partitionBy("stratum").orderBy("order")
    safe = each.withColumn("safe", binomial_tail(F.col("rejected"), F.col("n"), risk) <= doubt).withColumn("safe", F.min("safe").over(so_far))
    strictest = safe.filter("safe").groupBy("stratum").agg(F.max("order").alias("order"))
    cutoffs = {name: F.array(*(F.lit(rules.get(name)).cast("double") for rules in series)) for name in RULES}
    return strictest.select("stratum", *(F.get(values, F.col("order")).alias(f"{name}_cutoff") for name, values in cutoffs.items()))


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Signals of every document and whether it is kept.

    ``documents`` has ``doc_id``, ``text`` and the ``stratum`` column (null and
    empty ones share a stratum), ``labels`` has ``doc_id`` and ``quality`` (1: good);
    other columns are ignored.  ``base_failed`` texts have fewer than 10 words or
    over a fifth of their words in repeated windows, and are never kept; others
    go if a rule's certified cutoff for their stratum is exceeded.
    """
    measured = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_signals(F.col("text")).alias("signals"))
    signals = materialized(measured.select("doc_id", "stratum", "signals.*"), "text-signals").withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).withColumns({name: F.expr(measure) for name, (measure, _) in RULES.items()})
    good = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    cutoffs = certified_cutoffs(signals.filter("not base_failed").join(good, "doc_id"), risk, confidence)
    rejected = F.greatest(F.lit(False), *(F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False)) for name in RULES))
    return signals.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))

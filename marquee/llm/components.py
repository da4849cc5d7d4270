"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.skew import join_lookup
from marquee.llm.storage import materialized


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (``node``, ``label``).

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    loops don't matter.  Large-star and small-star steps alternate until every
    component is a star around its smallest node, in a number of rounds that
    grows with the logarithm of the longest path.  Each round aggregates
    neighbours before it joins, looks up nodes with very many links without moving
    those, and writes its links to the shared folder.
    """
    links = materialized(_downward(links), "components")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("times"))
        large = join_lookup(both, lowest, "a", "times", 2 * state[0]).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialized(large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("times"))
        small = join_lookup(large, lowest, "a", "times", state[0]).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))).select("col.*")
        links = materialized(_downward(small), "components")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum of them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to the smaller."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

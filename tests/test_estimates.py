"""Approximate, sampled, graph and model jobs checked against exact brute force or stated bounds."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components, k_core
from marquee.plans import graph
from tests.oracle import duck


def _rank_ok(values, answer, q):
    v = sorted(values)
    n = len(v)
    lo = v.index(answer) + 1
    hi = n - v[::-1].index(answer)
    return lo - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n


def test_top_values_with_more_values_than_tracked(spark):
    from marquee.operators.sketches import approx_top
    heavy = [(i, 4000 - 200 * i) for i in range(10)]
    rows = spark.range(60_000).select((F.col("id") + 100).alias("v")).unionByName(
        spark.createDataFrame(heavy, "v long, n long").select("v", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("v"))
    n = 60_000 + sum(c for _, c in heavy)
    top = approx_top(rows.repartition(4), "v", tracked=10_000).collect()
    assert [r.v for r in top] == list(range(10)) and [r["rank"] for r in top] == list(range(1, 11))
    assert all(abs(r.n - dict(heavy)[r.v]) <= 0.001 * n for r in top)


def test_graph_loops_finish_or_fail(spark):
    chain = spark.createDataFrame([(i, j) for i in range(12) for j in (i, i + 1)], "user_id long, item_id long")
    for run in (lambda: k_core(chain, 2, 2, max_rounds=1), lambda: connected_components(chain, max_rounds=1)):
        with pytest.raises(RuntimeError):
            run()
    assert connected_components(chain).select("component_id").distinct().count() == 1


def test_kcore_and_components_match_brute_force(spark, small_root):
    pairs = {(u, i): c for u, i, c in duck(small_root).execute(
        "SELECT user_id, item_id, count(*) FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL "
        "GROUP BY 1, 2").fetchall()}
    for k in (5, 20):
        core = set(pairs)
        while True:
            du = collections.Counter(u for u, _ in core)
            di = collections.Counter(i for _, i in core)
            pruned = {(u, i) for u, i in core if du[u] >= k and di[i] >= k}
            if pruned == core:
                break
            core = pruned
        from marquee.operators import graph as G
        from marquee.sources import tables
        got = {(r.user_id, r.item_id): r.n_rows for r in
               G.k_core(G.rating_edges(tables.ratings(spark, small_root)), k, k).collect()}
        assert got == {p: pairs[p] for p in core}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, i in pairs:
        a, b = find(("user", u)), find(("item", i))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for nodes in groups.values():
        cid = min(n[1] for n in nodes if n[0] == "user")
        expected.update({n: (cid, len(nodes)) for n in nodes})
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size)
           for r in graph.user_item_components(spark, small_root).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    from marquee.operators.graph import connected_components
    # A path user 0 - item 0 - user 1 - item 1 - ... plus a separate pair.
    edges = [(u, u) for u in range(30)] + [(u + 1, u) for u in range(29)] + [(100, 500)]
    df = spark.createDataFrame(edges, "user_id bigint, item_id bigint")
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size) for r in connected_components(df).collect()}
    assert all(v == (0, 60) for k, v in got.items() if k != ("user", 100) and k != ("item", 500))
    assert got[("user", 100)] == (100, 2) and got[("item", 500)] == (100, 2)


def test_stratified_quotas_are_exact_even_when_candidates_fall_short(spark):
    from marquee.operators.sketches import stratified_sample
    rows = [(21, i) for i in range(500)] + [(u, i) for u in range(1, 40) for i in range(u)]
    df = spark.createDataFrame(rows, "user_id bigint, v bigint")
    for spread, slack in ((6.0, 10), (0.0, 0)):
        got = {r.user_id: r["count"] for r in stratified_sample(df, "user_id", 0.1, 7, spread, slack)
               .groupBy("user_id").count().collect()}
        sizes = {u: sum(1 for uu, _ in rows if uu == u) for u in {u for u, _ in rows}}
        assert all(int(0.1 * n) <= got.get(u, 0) <= int(0.1 * n) + 1 for u, n in sizes.items())

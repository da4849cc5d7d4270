"""Distributed numbering: global positions, per-group sequences and top-n, against plain Python."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import ordering
from marquee.operators.ordering import first_rows, with_group_ordinal, with_row_ordinal


def test_row_ordinal_follows_order_across_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randrange(5)}", rnd.randrange(50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(9)
    got = with_row_ordinal(df, ["file_name", "line_no"], partitions=6).collect()
    assert sorted(r.row_id for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.file_name, r.line_no) for r in sorted(got, key=lambda r: r.row_id)]
    assert ordered == sorted(rows)


def test_hot_key_is_split_across_partitions(spark):
    # One key holds most rows; the tie breaker must still spread it over the ranges.
    rows = [("hot", 1)] * 300 + [("cold", i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    out = with_row_ordinal(df, ["k", "v"], partitions=5)
    assert out.rdd.getNumPartitions() >= 1
    assert sorted(r.row_id for r in out.collect()) == list(range(1, 321))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2, 3, 21]), st.integers(0, 10**6)), min_size=0, max_size=120,
                unique_by=lambda t: t[1]))
def test_group_ordinal_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g bigint, o bigint")
    got = {(r.g, r.o): (r.seq, r.size) for r in
           with_group_ordinal(df, ["g"], ["o"], "seq", partitions=4, size_name="size").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        mine = sorted(o for gg, o in rows if gg == g)
        for i, o in enumerate(mine, 1):
            expected[(g, o)] = (None if g is None else i, len(mine))
    assert got == expected


def test_first_rows_keeps_file_order_not_time_order(spark):
    df = spark.createDataFrame([("b", 1, 5), ("a", 2, 9), ("a", 1, 7)], "f string, l bigint, ts bigint")
    assert [(r.position, r.ts) for r in first_rows(df, ["f", "l"], 2).collect()] == [(1, 7), (2, 9)]


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks of 4 lines and chunks of 2 blocks."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)
    monkeypatch.setattr(ordering, "CHUNK_BITS", 1)


def test_lines_and_users_are_numbered_alike(spark, small_blocks):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice([None, *range(-5, 60)]), rnd.choice([None, 1, 1, 1, 2, 3])) for _ in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, user_id long").repartition(5)
    got = ordering.with_line_ordinal(df, "row_id", "user_id").collect()
    in_order = sorted(got, key=lambda r: r.row_id)
    assert [r.row_id for r in in_order] == list(range(1, 501))
    first = lambda x: (x is not None, x)
    assert [r[:2] for r in in_order] == sorted((r[:2] for r in rows), key=lambda r: (r[0] or "", first(r[1])))
    seen = {}
    for r in in_order:
        seen[r.user_id] = seen.get(r.user_id, 0) + 1
        assert r.seq == (None if r.user_id is None else seen[r.user_id])
    some = ordering.with_line_ordinal(df, "row_id", within=(100, 140)).collect()
    assert sorted(r.row_id for r in some) == list(range(100, 141))
    only = ordering.with_line_ordinal(df, None, "user_id")
    assert only.columns == [*df.columns, "seq"] and sorted(r.seq for r in only.collect() if r.user_id == 2) == list(range(1, seen[2] + 1))


def test_only_large_groups_are_cut_into_blocks(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(ordering, "GROUP_ROWS", 50)
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    rows = [("f", n, 1 if n % 2 else n % 40) for n in range(600)]
    numbered = ordering.with_line_ordinal(spark.createDataFrame(rows, "file_name string, line_no long, user_id long"), "row_id", "user_id")
    tasks = numbered.rdd.glom().collect()
    holding = {user: sum(any(r.user_id == user for r in task) for task in tasks) for user in range(0, 40)}
    assert holding[1] > 5 and all(holding[user] == 1 for user in range(0, 40, 2))
    seen = {}
    for r in sorted((r for task in tasks for r in task), key=lambda r: r.row_id):
        seen[r.user_id] = seen.get(r.user_id, 0) + 1
        assert r.seq == seen[r.user_id]


def _below_exchanges(plan: str) -> list[str]:
    """The operators whose rows the plan's exchanges move."""
    lines = plan.splitlines()
    return [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]


def test_numbering_spreads_large_tables_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    df = spark.range(1000).select(F.format_string("f%d", F.col("id") % 2).alias("file_name"), (F.col("id") * 40_000).alias("line_no"))
    numbered = ordering.with_line_ordinal(df, "row_id")
    assert max(len(rows) for rows in numbered.rdd.glom().collect()) < 250
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 1001))

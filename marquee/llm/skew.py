"""Joins in which a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys at most that are looked up in place.
FREQUENT = 10_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` that has each ``key`` once and, in ``times``, how many rows have it.

    ``total`` is the number of rows.  Keys with over a 10,000th of them can't be more
    than 10,000; they are broadcast, so their rows stay spread as they are.  All others
    are shuffled by key.  ``rows`` is read twice, so it should be cheap to compute.
    """
    frequent = F.col(times) > total / FREQUENT
    few = lookup.filter(frequent)
    rare = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(lookup.filter(~frequent), key)
    return rows.join(F.broadcast(few), key).unionByName(rare)

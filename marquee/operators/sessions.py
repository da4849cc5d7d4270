"""Sessions of each user's activity: runs of events separated by less than a gap.

A window ``lag`` over each user moves a whole user into one task.  Here the
events are range-partitioned on (user, time) and frozen, so a heavy user is
spread over several partitions.  Each (user, partition) cell is processed by
its own window; the first event of a cell looks back to the user's latest
event in earlier partitions (a per-cell table, one row per cell), and
session numbers are shifted by the sessions started in earlier cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import range_layout, task_count, with_group_ordinal

_PID = "__pid"
_TIE = "__tie"


def with_sessions(events: DataFrame, user: str, time: str, gap: int, name: str = "session",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per user, a new session starting after more than ``gap`` time units.

    Rows with a null user or time are left out.
    """
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    tasks, cell = partitions or task_count(rows), [user, _PID]
    laid = range_layout(rows, [user, time], tasks).repartition(tasks, *cell)
    earlier = Window.partitionBy(user).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cells = laid.groupBy(*cell).agg(F.max(time).alias("__last")).select(
        *cell, F.max("__last").over(earlier).alias("__before"))
    w = Window.partitionBy(*cell).orderBy(time, _TIE)
    prev = F.coalesce(F.lag(time).over(w), F.col("__before"))
    flagged = laid.join(cells, cell).withColumn(
        "__start", F.when(prev.isNull() | (F.col(time) - prev > gap), 1).otherwise(0))
    numbered = flagged.withColumn("__local", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = numbered.groupBy(*cell).agg(F.sum("__start").alias("__n")).select(
        *cell, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__prior"))
    out = numbered.join(starts, cell).withColumn(name, (F.col("__prior") + F.col("__local")).cast("bigint"))
    return out.drop(_PID, "__mid", _TIE, "__before", "__start", "__local", "__prior")


def session_summary(sessioned: DataFrame, user: str, time: str, name: str = "session") -> DataFrame:
    """Per user: events, sessions, median session length (the lower median) and mean events per session.

    Sessions collapse to one row each; the median is exact: each user's
    sessions are numbered by length with the range-partitioned group
    ordinal, so a user with very many sessions is still split across tasks.
    """
    sessions = sessioned.groupBy(user, name).agg(
        F.count(F.lit(1)).alias("__events"), (F.max(time) - F.min(time)).alias("__length"))
    ranked = with_group_ordinal(sessions, [user], ["__length"], "__rank", size_name="__count")
    medians = ranked.where(F.col("__rank") == F.ceil(F.col("__count") / 2)).select(
        user, F.col("__length").alias("median_session_seconds"))
    totals = sessions.groupBy(user).agg(
        F.sum("__events").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_sessions"),
        (F.sum("__events") / F.count(F.lit(1))).alias("ratings_per_session"),
    )
    return totals.join(medians, user).select(user, "n_ratings", "n_sessions", "median_session_seconds",
                                             "ratings_per_session")

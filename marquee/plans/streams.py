"""Streaming jobs run to completion over the tables present now.

Each job gets fresh sink and checkpoint folders under the session's
checkpoint root, processes all available input with the *available now*
trigger and returns the final result as a batch DataFrame.  Pointing the
library functions of :mod:`marquee.streaming.jobs` at fixed folders instead
gives the long-running, restartable form of the same jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ingest import MEMBER_FIELDS
from marquee.plans import ingest as ingest_plans
from marquee.plans import quality
from marquee.session import scratch_folder
from marquee.sources import tables
from marquee.sources.sinks import read_current
from marquee.streaming import jobs as J


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_folder(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_ingest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the good delivered rating lines, loaded by the restartable streaming loader."""
    sink, checkpoint = _folders(spark, "stream-ingest-ratings")
    J.load_rating_lines(spark, tables.table_path(root, "rating_lines"), sink, checkpoint)
    return J.loaded_ratings(spark, sink)


STREAM_INGEST_RATINGS_SQL = ingest_plans.INGEST_RATING_LINES_SQL


def stream_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final running count of rating rows per item."""
    sink, checkpoint = _folders(spark, "stream-item-counts")
    running = J.item_counts(J.read_stream(spark, tables.table_path(root, "ratings")))
    J.run_aggregate(running, ["item_id"], sink, checkpoint)
    return J.latest_changes(spark, sink, ["item_id"], running.schema)


STREAM_ITEM_COUNTS_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id"


def stream_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Final running per-user rows, first and last rating time and latest load time."""
    sink, checkpoint = _folders(spark, "stream-user-activity")
    running = J.user_activity(J.read_stream(spark, tables.table_path(root, "ratings")))
    J.run_aggregate(running, ["user_id"], sink, checkpoint)
    return J.latest_changes(spark, sink, ["user_id"], running.schema)


STREAM_USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, max(loaded_at) AS last_loaded_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def stream_hourly_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final hourly event-time windows of rows and mean valid rating, late rows included."""
    sink, checkpoint = _folders(spark, "stream-hourly-counts")
    running = J.hourly_counts(J.read_stream(spark, tables.table_path(root, "ratings")))
    J.run_aggregate(running, ["window_start"], sink, checkpoint)
    latest = J.latest_changes(spark, sink, ["window_start"], running.schema)
    return latest.select(
        "window_start", "window_end", "n_ratings", F.try_divide("__sum", "__valid").alias("mean_rating")
    )


STREAM_HOURLY_RATING_COUNTS_SQL = """
WITH h AS (SELECT make_timestamp(CAST(floor(ts / 3600.0) AS BIGINT) * 3600 * 1000000) AS window_start, rating
           FROM ratings WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_ratings,
       avg(CASE WHEN rating IN (1, 2, 3, 4, 5) THEN rating END) AS mean_rating
FROM h GROUP BY window_start
"""


def stream_watermarked_daily_counts(spark: SparkSession, root: str, lateness: str = "2 days") -> DataFrame:
    """Daily event-time counts emitted once the watermark passes each day; too-late rows dropped."""
    sink, checkpoint = _folders(spark, "stream-daily-counts")
    J.run_append(J.daily_counts_after_lateness(J.read_stream(spark, tables.table_path(root, "ratings")), lateness),
                 sink, checkpoint)
    return spark.read.parquet(sink)


def stream_dedupe_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows passed once per delivered line by the streaming de-duplicator."""
    sink, checkpoint = _folders(spark, "stream-dedupe")
    J.run_append(J.deduplicated(J.read_stream(spark, tables.table_path(root, "ratings"))), sink, checkpoint)
    return spark.read.parquet(sink).select(*tables.RATING_COLUMNS)


STREAM_DEDUPE_RATINGS_SQL = quality.DEDUPE_RATINGS_SQL


def stream_member_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The member table after the streaming job has applied every delivered member line."""
    table, checkpoint = _folders(spark, "stream-member-upserts")
    members = tables.members(spark, root)
    J.apply_member_deliveries(members, tables.table_path(root, "member_lines"), table, f"{table}-quarantine", checkpoint)
    merged = read_current(spark, table)
    return (members.distinct() if merged is None else merged).select(*MEMBER_FIELDS)


STREAM_MEMBER_UPSERTS_SQL = ingest_plans.UPSERT_MEMBERS_SQL


"""Activity jobs: rating sessions per user, the monthly drift of rating behaviour and item trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.sessions import session_summary, with_sessions
from marquee.sources import tables

SESSION_GAP_SECONDS = 30 * 60
VALID = "rating IN (1, 2, 3, 4, 5)"


def user_rating_sessions(spark: SparkSession, root: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: rating rows, sessions (a new one after more than 30 minutes without a rating),
    median session length in seconds and mean ratings per session."""
    r = tables.ratings(spark, root).select("user_id", "ts")
    return session_summary(with_sessions(r, "user_id", "ts", gap), "user_id", "ts")


USER_RATING_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS k FROM ratings
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
  l AS (SELECT user_id, ts, k, lag(ts) OVER (PARTITION BY user_id ORDER BY k) AS prev FROM r),
  s AS (SELECT user_id, ts,
               sum(CASE WHEN prev IS NULL OR ts - prev > {SESSION_GAP_SECONDS} THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS session
        FROM l),
  g AS (SELECT user_id, session, count(*) AS events, max(ts) - min(ts) AS len FROM s GROUP BY 1, 2)
SELECT user_id, sum(events) AS n_ratings, count(*) AS n_sessions,
       quantile_disc(len, 0.5) AS median_session_seconds, sum(events) / count(*) AS ratings_per_session
FROM g GROUP BY user_id
"""


def rating_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar month of rating time: rows, valid ratings, their mean and the share of each star."""
    r = tables.ratings(spark, root).where(F.col("ts").isNotNull())
    valid = C.valid_rating_or_null("rating")
    shares = [F.try_divide(F.count(F.when(F.col("rating") == s, 1)), F.count(valid)).alias(f"share_{s}") for s in range(1, 6)]
    return r.groupBy(C.utc_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count(valid).alias("n_valid"), F.avg(valid).alias("mean_rating"),
        *shares,
    )


RATING_DRIFT_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS month,
       count(*) AS n_ratings, count(CASE WHEN {VALID} THEN 1 END) AS n_valid,
       avg(CASE WHEN {VALID} THEN rating END) AS mean_rating,
       {", ".join(f"count(CASE WHEN rating = {s} THEN 1 END) / count(CASE WHEN {VALID} THEN 1 END) AS share_{s}"
                  for s in range(1, 6))}
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def item_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per item and UTC calendar quarter of rating time: valid ratings, their mean, and the change
    of the mean from the item's previous quarter with ratings (null for its first).

    Ratings collapse to one row per (item, quarter) first, so the per-item
    window only sees a handful of quarters however popular the item is.
    """
    r = tables.ratings(spark, root).where(
        F.col("item_id").isNotNull() & F.col("ts").isNotNull() & C.valid_rating_filter("rating"))
    quarters = r.groupBy("item_id", F.trunc(C.utc_date("ts"), "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    previous = F.lag("mean_rating").over(Window.partitionBy("item_id").orderBy("quarter"))
    return quarters.withColumn("mean_change", F.col("mean_rating") - previous)


ITEM_RATING_TREND_SQL = f"""
WITH q AS (SELECT item_id,
                  CAST(date_trunc('quarter', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE)
                    AS quarter,
                  count(*) AS n_ratings, avg(rating) AS mean_rating
           FROM ratings WHERE item_id IS NOT NULL AND ts IS NOT NULL AND {VALID}
           GROUP BY 1, 2)
SELECT item_id, quarter, n_ratings, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY item_id ORDER BY quarter) AS mean_change
FROM q
"""


def member_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar month with ratings: active users, users active in the previous month who
    rate again (retained) and who rate nothing (churned).

    Ratings collapse to distinct (user, month) pairs; shifting them one month
    and joining on (user, month) finds continuing users, so no per-user
    sequence is ever held in one task.
    """
    r = tables.ratings(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    active = r.select("user_id", C.utc_month("ts").alias("month")).distinct()
    months = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"))
    carried = active.select("user_id", F.add_months("month", 1).alias("month"))
    flagged = carried.join(active.withColumn("__again", F.lit(True)), ["user_id", "month"], "left")
    moves = flagged.groupBy("month").agg(
        F.count_if(F.col("__again").isNotNull()).alias("retained_users"),
        F.count_if(F.col("__again").isNull()).alias("churned_users"))
    return months.join(moves, "month", "left").select(
        "month", "active_users", F.coalesce("retained_users", F.lit(0)).alias("retained_users"),
        F.coalesce("churned_users", F.lit(0)).alias("churned_users"))


MEMBER_CHURN_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS month
           FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL),
  m AS (SELECT month, count(*) AS active_users FROM a GROUP BY month),
  c AS (SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month,
               count(*) FILTER (WHERE n.user_id IS NOT NULL) AS retained_users,
               count(*) FILTER (WHERE n.user_id IS NULL) AS churned_users
        FROM a p LEFT JOIN a n ON n.user_id = p.user_id AND n.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
        GROUP BY 1)
SELECT m.month, m.active_users, coalesce(c.retained_users, 0) AS retained_users,
       coalesce(c.churned_users, 0) AS churned_users
FROM m LEFT JOIN c ON c.month = m.month
"""

"""Segment jobs: rating statistics by member attribute, genre, release year, day, hour and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import features, segments as S
from marquee.plans.features import RELEASE_YEAR_CTE, TITLE_GENRES_CTE
from marquee.sources import tables

VALID = "rating IN (1, 2, 3, 4, 5)"
NORMALIZED_OCCUPATION = r"lower(regexp_replace(occupation, '^\s+|\s+$', '', 'g'))"
UPPER_GENDER = r"upper(regexp_replace(gender, '^\s+|\s+$', '', 'g'))"


def rating_stats_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Valid-rating count, raters, mean and population deviation per normalised occupation."""
    return S.stats_by_member_attribute(
        tables.ratings(spark, root), tables.members(spark, root),
        C.normalized_text("occupation"), "occupation", with_stdev=True,
    ).select("occupation", "n_ratings", "n_users", "mean_rating", "stdev")


def _member_stats_sql(group_expr: str, name: str, stdev: bool) -> str:
    extra = ", stddev_pop(r.rating) AS stdev" if stdev else ""
    return f"""
WITH m AS (SELECT DISTINCT user_id, {group_expr} AS {name} FROM members)
SELECT m.{name}, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating{extra}
FROM ratings r JOIN m ON m.user_id = r.user_id
WHERE r.{VALID}
GROUP BY m.{name}
"""


RATING_STATS_BY_OCCUPATION_SQL = _member_stats_sql(NORMALIZED_OCCUPATION, "occupation", True)


def rating_stats_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Valid-rating count, raters and mean per gender, trimmed and upper-cased."""
    return S.stats_by_member_attribute(
        tables.ratings(spark, root), tables.members(spark, root), C.upper_trimmed("gender"), "gender",
    ).select("gender", "n_ratings", "n_users", "mean_rating")


RATING_STATS_BY_GENDER_SQL = _member_stats_sql(UPPER_GENDER, "gender", False)


def rating_stats_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Valid-rating count, raters and mean per ten-year age band (null band for missing or junk ages)."""
    return S.stats_by_member_attribute(
        tables.ratings(spark, root), tables.members(spark, root), S.age_band("age"), "band",
    ).select("band", "n_ratings", "n_users", "mean_rating")


RATING_STATS_BY_AGE_BAND_SQL = _member_stats_sql(
    "CASE WHEN age BETWEEN 0 AND 119 THEN CAST(floor(age / 10) * 10 AS INTEGER) END", "band", False
)


def _item_genres(spark: SparkSession, root: str) -> DataFrame:
    return features.title_genre_pairs(tables.titles(spark, root), tables.genres(spark, root))


def rating_stats_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Valid-rating count, rated items and mean per genre; a rating counts in each genre of its title."""
    per_item = S.item_rating_parts(tables.ratings(spark, root))
    joined = per_item.join(_item_genres(spark, root), "item_id")
    return S.rolled_up(joined, ["genre_id", "genre"], "n_items").select(
        "genre_id", "genre", "n_ratings", "n_items", "mean_rating"
    )


RATING_STATS_BY_GENRE_SQL = f"""
WITH {TITLE_GENRES_CTE}
SELECT tg.genre_id, tg.genre, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_items, avg(r.rating) AS mean_rating
FROM ratings r JOIN tg ON tg.item_id = r.item_id
WHERE r.{VALID}
GROUP BY tg.genre_id, tg.genre
"""


def top_items_per_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k titles of each genre with the most valid ratings (ties by smaller item id).

    The rank filter lets Spark cut each genre to k rows per partition before
    the shuffle (window group limit), so a large genre never moves whole.
    """
    counts = S.valid_ratings(tables.ratings(spark, root)).where(F.col("item_id").isNotNull()) \
        .groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(_item_genres(spark, root).select("item_id", "genre_id"), "item_id")
    w = Window.partitionBy("genre_id").orderBy(F.col("n").desc(), F.col("item_id"))
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("genre_id", "rank", "item_id", "n")


TOP_ITEMS_PER_GENRE_SQL = f"""
WITH {TITLE_GENRES_CTE},
  c AS (SELECT item_id, count(*) AS n FROM ratings WHERE {VALID} AND item_id IS NOT NULL GROUP BY item_id),
  j AS (SELECT tg.genre_id, c.item_id, c.n,
               CAST(row_number() OVER (PARTITION BY tg.genre_id ORDER BY c.n DESC, c.item_id) AS INTEGER) AS rank
        FROM c JOIN tg ON tg.item_id = c.item_id)
SELECT genre_id, rank, item_id, n FROM j WHERE rank <= 5
"""


def mean_rating_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Valid-rating count, rated items and mean per release year of the rated titles."""
    per_item = S.item_rating_parts(tables.ratings(spark, root))
    years = features.title_ages(tables.titles(spark, root)).select("item_id", "release_year")
    return S.rolled_up(per_item.join(years, "item_id"), ["release_year"], "n_items").select(
        "release_year", "n_ratings", "n_items", "mean_rating"
    )


MEAN_RATING_BY_RELEASE_YEAR_SQL = f"""
WITH {RELEASE_YEAR_CTE}
SELECT y.release_year, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_items, avg(r.rating) AS mean_rating
FROM ratings r JOIN y ON y.item_id = r.item_id
WHERE r.{VALID} AND y.release_year IS NOT NULL AND y.release_year <> 1900
GROUP BY y.release_year
"""


def ratings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct raters and mean valid rating per UTC calendar day of the rating time."""
    r = tables.ratings(spark, root).where(F.col("ts").isNotNull())
    return r.groupBy(C.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(C.valid_rating_or_null("rating")).alias("mean_rating"),
    )


RATINGS_PER_DAY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(CASE WHEN {VALID} THEN rating END) AS mean_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def ratings_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """All 168 (ISO weekday, hour) cells in UTC with rows and mean valid rating; empty cells kept."""
    r = tables.ratings(spark, root).where(F.col("ts").isNotNull())
    cells = r.groupBy(C.iso_weekday("ts").alias("iso_weekday"), C.utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(C.valid_rating_or_null("rating")).alias("mean_rating")
    )
    grid = spark.range(0, 7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("iso_weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(cells, ["iso_weekday", "hour"], "left").select(
        "iso_weekday", "hour", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating"
    )


RATINGS_BY_HOUR_WEEKDAY_SQL = f"""
WITH c AS (SELECT CAST(isodow(to_timestamp(ts)) AS INTEGER) AS iso_weekday,
                  CAST(hour(to_timestamp(ts)) AS INTEGER) AS hour, rating
           FROM ratings WHERE ts IS NOT NULL),
     g AS (SELECT CAST(d AS INTEGER) AS iso_weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(d), range(0, 24) u(h))
SELECT g.iso_weekday, g.hour, count(c.iso_weekday) AS n_ratings,
       avg(CASE WHEN c.{VALID} THEN c.rating END) AS mean_rating
FROM g LEFT JOIN c ON c.iso_weekday = g.iso_weekday AND c.hour = g.hour
GROUP BY g.iso_weekday, g.hour
"""


def item_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rated item: rows, valid ratings, mean, deviation, first and last rating time, and title."""
    r = tables.ratings(spark, root).where(F.col("item_id").isNotNull())
    valid = C.valid_rating_or_null("rating")
    summary = r.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(valid).alias("n_valid"),
        F.avg(valid).alias("mean_rating"),
        F.stddev_pop(valid).alias("stdev"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    t = tables.titles(spark, root).select("item_id", "title")
    return summary.join(t, "item_id", "left").select(
        "item_id", "title", "n_rows", "n_valid", "mean_rating", "stdev", "first_ts", "last_ts"
    )


ITEM_RATING_SUMMARY_SQL = f"""
WITH s AS (SELECT item_id, count(*) AS n_rows, count(CASE WHEN {VALID} THEN 1 END) AS n_valid,
                  avg(CASE WHEN {VALID} THEN rating END) AS mean_rating,
                  stddev_pop(CASE WHEN {VALID} THEN rating END) AS stdev,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT s.item_id, t.title, n_rows, n_valid, mean_rating, stdev, first_ts, last_ts
FROM s LEFT JOIN titles t ON t.item_id = s.item_id
"""


def _catalogued_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings with non-null user and catalogued item, collapsed to (user, item) count and sum."""
    r = S.valid_ratings(tables.ratings(spark, root)).where(F.col("user_id").isNotNull())
    pairs = r.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("__n"), F.sum("rating").alias("__s"))
    return pairs.join(tables.titles(spark, root).select("item_id"), "item_id", "left_semi")


def user_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user and genre: ratings in that genre and their share of the user's catalogued ratings."""
    pairs = _catalogued_pairs(spark, root)
    totals = pairs.groupBy("user_id").agg(F.sum("__n").alias("__total"))
    per_genre = pairs.join(_item_genres(spark, root).select("item_id", "genre_id"), "item_id") \
        .groupBy("user_id", "genre_id").agg(F.sum("__n").alias("n"))
    return per_genre.join(totals, "user_id").select(
        "user_id", "genre_id", "n", (F.col("n") / F.col("__total")).alias("share")
    )


USER_GENRE_PROFILE_SQL = f"""
WITH {TITLE_GENRES_CTE},
  r AS (SELECT user_id, item_id FROM ratings
        WHERE user_id IS NOT NULL AND {VALID} AND item_id IN (SELECT item_id FROM titles)),
  t AS (SELECT user_id, count(*) AS total FROM r GROUP BY user_id),
  g AS (SELECT r.user_id, tg.genre_id, count(*) AS n FROM r JOIN tg ON tg.item_id = r.item_id
        GROUP BY r.user_id, tg.genre_id)
SELECT g.user_id, g.genre_id, g.n, g.n / t.total AS share FROM g JOIN t ON t.user_id = g.user_id
"""


def occupation_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised occupation and genre: ratings, mean and share of the occupation's ratings."""
    pairs = _catalogued_pairs(spark, root)
    occ = S.member_attributes(tables.members(spark, root)).select(
        "user_id", C.normalized_text("occupation").alias("occupation")
    )
    per_item = pairs.join(occ, "user_id").groupBy("occupation", "item_id").agg(
        F.sum("__n").alias("__n"), F.sum("__s").alias("__s")
    )
    totals = per_item.groupBy("occupation").agg(F.sum("__n").alias("__total"))
    per_genre = per_item.join(_item_genres(spark, root).select("item_id", "genre_id"), "item_id") \
        .groupBy("occupation", "genre_id").agg(F.sum("__n").alias("n"), F.sum("__s").alias("__s"))
    joined = per_genre.join(totals, per_genre["occupation"].eqNullSafe(totals["occupation"])).drop(totals["occupation"])
    return joined.select(
        "occupation", "genre_id", "n", (F.col("__s") / F.col("n")).alias("mean_rating"),
        (F.col("n") / F.col("__total")).alias("share"),
    )


OCCUPATION_GENRE_AFFINITY_SQL = f"""
WITH {TITLE_GENRES_CTE},
  m AS (SELECT DISTINCT user_id, {NORMALIZED_OCCUPATION} AS occupation FROM members),
  r AS (SELECT m.occupation, r.item_id, r.rating FROM ratings r JOIN m ON m.user_id = r.user_id
        WHERE r.{VALID} AND r.item_id IN (SELECT item_id FROM titles)),
  t AS (SELECT occupation, count(*) AS total FROM r GROUP BY occupation),
  g AS (SELECT r.occupation, tg.genre_id, count(*) AS n, avg(r.rating) AS mean_rating
        FROM r JOIN tg ON tg.item_id = r.item_id GROUP BY r.occupation, tg.genre_id)
SELECT g.occupation, g.genre_id, g.n, g.mean_rating, g.n / t.total AS share
FROM g JOIN t ON g.occupation IS NOT DISTINCT FROM t.occupation
"""


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar month: rating rows, active users and users rating for the first time."""
    r = tables.ratings(spark, root).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    user_months = r.groupBy("user_id", C.utc_month("ts").alias("month")).agg(F.count(F.lit(1)).alias("__n"))
    active = user_months.groupBy("month").agg(
        F.sum("__n").alias("n_ratings"), F.count(F.lit(1)).alias("active_users")
    )
    firsts = user_months.groupBy("user_id").agg(F.min("month").alias("month")) \
        .groupBy("month").agg(F.count(F.lit(1)).alias("new_users"))
    return active.join(firsts, "month", "left").select(
        "month", "n_ratings", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users")
    )


MONTHLY_ACTIVE_USERS_SQL = """
WITH r AS (SELECT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE)
                  AS month
           FROM ratings WHERE ts IS NOT NULL AND user_id IS NOT NULL),
  f AS (SELECT user_id, min(month) AS month FROM r GROUP BY user_id),
  a AS (SELECT month, count(*) AS n_ratings, count(DISTINCT user_id) AS active_users FROM r GROUP BY month),
  nu AS (SELECT month, count(*) AS new_users FROM f GROUP BY month)
SELECT a.month, a.n_ratings, a.active_users, coalesce(nu.new_users, 0) AS new_users
FROM a LEFT JOIN nu ON nu.month = a.month
"""

"""Profiling jobs over ratings and members: counts, frequency tables, summaries and top lists.

Each job takes a session and the folder that holds the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the stored tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.operators.ordering import first_rows
from marquee.session import scratch_folder
from marquee.sources import tables

MEMBER_DISTINCT = {"n_users": "user_id", "n_genders": "gender", "n_occupations": "occupation",
                   "n_zip_codes": "zip_code"}


@dataclass
class RatingProfile:
    """Everything the rating profile computes; ``summary`` is the one-row headline."""

    summary: DataFrame
    per_user: DataFrame
    per_item: DataFrame
    distribution: DataFrame
    top_users: DataFrame
    top_items: DataFrame


@dataclass
class MemberProfile:
    summary: DataFrame
    per_occupation: DataFrame
    per_gender: DataFrame
    age_histogram: DataFrame


def profile_ratings(ratings: DataFrame, k: int = 10) -> RatingProfile:
    """Rating value statistics plus activity tables per user and item."""
    return RatingProfile(
        summary=profile.numeric_summary(ratings, "rating"),
        per_user=profile.sort_by_count(profile.value_counts(ratings, "user_id"), "user_id"),
        per_item=profile.sort_by_count(profile.value_counts(ratings, "item_id"), "item_id"),
        distribution=profile.value_counts(ratings, "rating"),
        top_users=profile.top_k(ratings, "user_id", k),
        top_items=profile.top_k(ratings, "item_id", k),
    )


def write_profile(profile: RatingProfile | MemberProfile, out_dir: str) -> None:
    """Write every table of a profile as Parquet under ``out_dir/<table>`` (replacing earlier output)."""
    for name, df in vars(profile).items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def profile_members(members: DataFrame, bins: int = 30) -> MemberProfile:
    """Exact distinct counts of member attributes, frequency tables and an age histogram."""
    return MemberProfile(
        summary=profile.distinct_counts(members, MEMBER_DISTINCT),
        per_occupation=profile.value_counts(members, "occupation"),
        per_gender=profile.value_counts(members, "gender"),
        age_histogram=profile.equal_width_histogram(members, "age", bins),
    )


# --- jobs ---------------------------------------------------------------------------------

def top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k items with the most rating rows, ranked; ties go to the smaller id."""
    return profile.top_k(tables.ratings(spark, root), "item_id", k)


TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM (SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id)
ORDER BY n DESC, item_id LIMIT 10
"""


def top_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k users with the most rating rows, ranked; ties go to the smaller id."""
    return profile.top_k(tables.ratings(spark, root), "user_id", k)


TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 10
"""


def ratings_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per item, most rated first; unrated items are absent."""
    return profile.sort_by_count(profile.value_counts(tables.ratings(spark, root), "item_id"), "item_id")


RATINGS_PER_ITEM_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id NULLS LAST
"""


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per user, most active first."""
    return profile.sort_by_count(profile.value_counts(tables.ratings(spark, root), "user_id"), "user_id")


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id ORDER BY n DESC, user_id NULLS LAST
"""


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each rating value occurs, odd values and null included."""
    return profile.value_counts(tables.ratings(spark, root), "rating")


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def members_per_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Member rows per occupation value exactly as written."""
    return profile.value_counts(tables.members(spark, root), "occupation")


MEMBERS_PER_OCCUPATION_SQL = "SELECT occupation, count(*) AS n FROM members GROUP BY occupation"


def members_per_gender(spark: SparkSession, root: str) -> DataFrame:
    """Member rows per gender value exactly as written."""
    return profile.value_counts(tables.members(spark, root), "gender")


MEMBERS_PER_GENDER_SQL = "SELECT gender, count(*) AS n FROM members GROUP BY gender"


def member_age_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width age bins from the lowest to the highest age, empty bins kept."""
    return profile.equal_width_histogram(tables.members(spark, root), "age", bins)


MEMBER_AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT CAST(age AS BIGINT) AS age FROM members WHERE age IS NOT NULL),
     b AS (SELECT min(age) AS lo, max(age) AS hi FROM a),
     binned AS (
       SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(((a.age - b.lo) * 30) // (b.hi - b.lo), 29) END AS bin
       FROM a, b),
     counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CAST(b.lo AS DOUBLE) + g.bin * CAST(b.hi - b.lo AS DOUBLE) / 30 AS lo,
       CAST(b.lo AS DOUBLE) + (g.bin + 1) * CAST(b.hi - b.lo AS DOUBLE) / 30 AS hi,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN range(30) AS g(bin) LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
"""


def explore_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-row profile of the rating value: count, min, max, total, mean and population deviation.

    The per-user and per-item activity tables, the rating distribution and the
    top-ten lists are written to ``out_dir``, by default a new scratch folder.
    """
    result = profile_ratings(tables.ratings(spark, root))
    write_profile(result, out_dir or scratch_folder(spark, "rating-profile"))
    return result.summary


EXPLORE_RATINGS_SQL = """
SELECT count(rating) AS n, min(rating) AS min_rating, max(rating) AS max_rating,
       sum(rating) AS total, avg(rating) AS mean, stddev_pop(rating) AS stdev
FROM ratings
"""


def explore_members(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exact distinct user ids, genders, occupations and zip codes among members.

    The occupation and gender frequency tables and the age histogram are written
    to ``out_dir``, by default a new scratch folder.
    """
    result = profile_members(tables.members(spark, root))
    write_profile(result, out_dir or scratch_folder(spark, "member-profile"))
    return result.summary


EXPLORE_MEMBERS_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT gender) AS n_genders,
       count(DISTINCT occupation) AS n_occupations, count(DISTINCT zip_code) AS n_zip_codes
FROM members
"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, distinct items and rows of the rating data."""
    r = tables.ratings(spark, root)
    return r.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


DATASET_SUMMARY_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings
FROM ratings
"""


def first_timestamps(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Timestamps of the first n rating rows in delivery order (not the n earliest)."""
    r = tables.ratings(spark, root).select("file_name", "line_no", "ts")
    return first_rows(r, ["file_name", "line_no"], n).select("position", "ts")


FIRST_TIMESTAMPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS position, ts
FROM ratings ORDER BY file_name, line_no LIMIT 5
"""

"""Feature jobs: title ages, release-date parse quality, occupation codes, time categories, genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features
from marquee.operators.profile import value_counts
from marquee.sources import tables


def explore_titles(spark: SparkSession, root: str) -> DataFrame:
    """Age in years as of 2016 of every title whose release date gives a usable year."""
    return features.title_ages(tables.titles(spark, root))


# Year token of a release date, as DuckDB SQL over ``titles``.
RELEASE_YEAR_CTE = r"""y AS (
  SELECT t.*, CASE WHEN regexp_full_match(string_split(release_date, '-')[3], '\+?[0-9]+')
                   THEN TRY_CAST(string_split(release_date, '-')[3] AS INTEGER) END AS release_year
  FROM titles t)"""

EXPLORE_TITLES_SQL = f"""
WITH {RELEASE_YEAR_CTE}
SELECT item_id, release_year, 2016 - release_year AS age FROM y
WHERE release_year IS NOT NULL AND release_year <> 1900
"""


def release_date_quality(spark: SparkSession, root: str) -> DataFrame:
    """Titles counted by how their release date parses (null, empty, no_year, sentinel, standard, other_year)."""
    t = tables.titles(spark, root).select(features.release_date_outcome("release_date").alias("outcome"))
    return value_counts(t, "outcome")


RELEASE_DATE_QUALITY_SQL = f"""
WITH {RELEASE_YEAR_CTE},
  o AS (SELECT CASE WHEN release_date IS NULL THEN 'null'
                    WHEN release_date = '' THEN 'empty'
                    WHEN release_year IS NULL THEN 'no_year'
                    WHEN release_year = 1900 THEN 'sentinel'
                    WHEN regexp_full_match(release_date, '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
                      THEN 'standard'
                    ELSE 'other_year' END AS outcome FROM y)
SELECT outcome, count(*) AS n FROM o GROUP BY outcome
"""


def encode_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical (code point) index and full one-hot codebook of the occupations found among members."""
    return features.one_hot_codebook(tables.members(spark, root), "occupation")


OCCUPATION_INDEX_CTE = """v AS (SELECT DISTINCT occupation FROM members WHERE occupation IS NOT NULL),
  i AS (SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS idx FROM v),
  k AS (SELECT count(*) AS k FROM v)"""

ENCODE_OCCUPATIONS_SQL = f"""
WITH {OCCUPATION_INDEX_CTE}
SELECT occupation, idx, [CAST(j = idx AS INTEGER) FOR j IN range(k)] AS vec FROM i, k
"""


def one_hot_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member row with its occupation index and one-hot vector."""
    m = tables.members(spark, root).select("user_id", "occupation")
    return features.one_hot_encode(m, "occupation", "occupation_idx", "occupation_vec").select(
        "user_id", "occupation", "occupation_idx", "occupation_vec"
    )


ONE_HOT_MEMBERS_SQL = f"""
WITH {OCCUPATION_INDEX_CTE}
SELECT m.user_id, m.occupation, i.idx AS occupation_idx,
       [CAST(coalesce(j = i.idx, false) AS INTEGER) FOR j IN range(k.k)] AS occupation_vec
FROM members m LEFT JOIN i ON m.occupation = i.occupation CROSS JOIN k
"""


def categorize_rating_times(spark: SparkSession, root: str) -> DataFrame:
    """Each rating's Unix time as UTC date-time, hour, ISO weekday and part of day."""
    r = tables.ratings(spark, root).select("file_name", "line_no", "user_id", "item_id", "ts")
    return features.time_categories(r)


CATEGORIZE_RATING_TIMES_SQL = """
WITH r AS (SELECT file_name, line_no, user_id, item_id, ts, CAST(to_timestamp(ts) AS TIMESTAMP) AS rated_at
           FROM ratings)
SELECT file_name, line_no, user_id, item_id, ts, rated_at,
       CAST(hour(rated_at) AS INTEGER) AS hour, CAST(isodow(rated_at) AS INTEGER) AS iso_weekday,
       CASE WHEN hour(rated_at) < 6 THEN 'night' WHEN hour(rated_at) < 12 THEN 'morning'
            WHEN hour(rated_at) < 18 THEN 'afternoon' WHEN hour(rated_at) < 24 THEN 'evening' END AS day_part
FROM r
"""


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and genre whose flag is set."""
    return features.title_genre_pairs(tables.titles(spark, root), tables.genres(spark, root))


TITLE_GENRES_CTE = """tg AS (
  SELECT f.item_id, g.genre_id, g.genre
  FROM (SELECT item_id, unnest(genre_flags) AS flag, unnest(range(len(genre_flags))) AS pos FROM titles) f
  JOIN genres g ON g.genre_id = f.pos
  WHERE f.flag = 1)"""

TITLE_GENRES_SQL = f"WITH {TITLE_GENRES_CTE} SELECT item_id, genre_id, genre FROM tg"

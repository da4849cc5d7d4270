"""What audiences like: genre shares over time, unusual raters, unrated titles to recommend, taste segments."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.features import title_genre_pairs
from marquee.operators.ordering import attach_scalars
from marquee.operators.segments import member_attributes, valid_ratings
from marquee.plans.features import TITLE_GENRES_CTE
from marquee.plans.ingest import UPSERT_TITLES_SQL, merged_titles
from marquee.plans.quality import LATEST_RATING_PER_USER_ITEM_SQL, current_ratings
from marquee.plans.segments import NORMALIZED_OCCUPATION
from marquee.session import scratch_folder
from marquee.sources import tables
from marquee.sources.sinks import replace_table

VALID = "rating IN (1, 2, 3, 4, 5)"
SEED = 20160523

#: Users whose tastes are compared with the sets of genres in one task, and cells of such a comparison held at once.
USERS_PER_CHUNK, SCORED_TOGETHER = 8192, 1 << 22

# Python workers receive this module's functions by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def genres_by_title(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """(item_id, genre_ids) of every title; an empty array where it has no genre."""
    found = title_genre_pairs(titles, genres).groupBy("item_id").agg(F.array_sort(F.collect_list("genre_id")).alias("genre_ids"))
    return titles.select("item_id").join(found, "item_id", "left").select(
        "item_id", F.coalesce("genre_ids", F.array().cast("array<int>")).alias("genre_ids"))


def genre_share_by_occupation_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Per occupation, genre and UTC year, the genre's share of the occupation's valid ratings."""
    rows = valid_ratings(tables.ratings(spark, root)).where(F.col("ts").isNotNull())
    people = member_attributes(tables.members(spark, root)).select("user_id", C.normalized_text("occupation").alias("occupation"))
    per_item = rows.groupBy("user_id", "item_id", F.year(C.utc_date("ts")).alias("year")).agg(F.count(F.lit(1)).alias("n")) \
        .join(people, "user_id").groupBy("occupation", "item_id", "year").agg(F.sum("n").alias("n"))
    # The null beside the genres of a title counts all of its ratings.
    either = F.explode(F.concat("genre_ids", F.array(F.lit(None).cast("int"))))
    counted = per_item.join(genres_by_title(tables.titles(spark, root), tables.genres(spark, root)), "item_id") \
        .select("occupation", "year", "n", either.alias("genre_id")).groupBy("occupation", "genre_id", "year").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("genre_id").isNull(), F.col("n"))).over(Window.partitionBy("occupation", "year"))
    return counted.withColumn("total", total).where(F.col("genre_id").isNotNull()).select(
        "occupation", "genre_id", "year", "n", "total", (F.col("n") / F.col("total")).alias("share"))


GENRE_SHARE_BY_OCCUPATION_OVER_TIME_SQL = f"""
WITH {TITLE_GENRES_CTE},
  m AS (SELECT DISTINCT user_id, {NORMALIZED_OCCUPATION} AS occupation FROM members),
  c AS (SELECT m.occupation, r.item_id, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
        FROM ratings r JOIN m ON m.user_id = r.user_id JOIN titles t ON t.item_id = r.item_id WHERE {VALID} AND ts IS NOT NULL),
  t AS (SELECT occupation, year, count(*) AS total FROM c GROUP BY ALL),
  n AS (SELECT occupation, genre_id, year, count(*) AS n FROM c JOIN tg ON tg.item_id = c.item_id GROUP BY ALL)
SELECT n.occupation, CAST(genre_id AS INTEGER) AS genre_id, n.year, n, total, n / total AS share
FROM n JOIN t ON t.year = n.year AND t.occupation IS NOT DISTINCT FROM n.occupation
"""


def rater_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per user, how far their current ratings lie from the mean that others give the same items."""
    kept = current_ratings(tables.ratings(spark, root)).where(C.valid_rating_filter("rating")).select("user_id", "item_id", "rating")
    items = kept.groupBy("item_id").agg(F.sum("rating").alias("sum"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    others = (F.col("sum") - F.col("rating")) / (F.col("n") - 1)
    return kept.join(items, "item_id").withColumn("others", others).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_compared"), F.avg("rating").alias("mean_rating"), F.avg("others").alias("mean_others"),
        F.avg(F.abs(F.col("rating") - F.col("others"))).alias("mean_abs_gap"))


RATER_DEVIATION_SQL = f"""
WITH k AS (SELECT * FROM ({LATEST_RATING_PER_USER_ITEM_SQL}) WHERE {VALID}),
  o AS (SELECT a.user_id, a.item_id, any_value(a.rating) AS rating, avg(b.rating) AS others
        FROM k a JOIN k b ON b.item_id = a.item_id AND b.user_id <> a.user_id GROUP BY a.user_id, a.item_id)
SELECT user_id, count(*) AS n_compared, avg(rating) AS mean_rating, avg(others) AS mean_others, avg(abs(rating - others)) AS mean_abs_gap
FROM o GROUP BY user_id
"""


def _nearest_sets(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def nearest(taste: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        users, user = np.unique(taste["user_id"].to_numpy(), return_inverse=True)
        genres, genre = np.unique(taste["genre_id"].to_numpy(), return_inverse=True)
        counts, members = np.zeros((len(users), len(genres))), np.zeros((len(genres), len(sets)))
        counts[user, genre] = taste["n"]
        for place, ids in enumerate(sets["genre_ids"]):
            members[np.isin(genres, ids), place] = 1
        sizes, found = np.sqrt(sets["genre_ids"].map(len).to_numpy()), []
        step = max(1, SCORED_TOGETHER // max(1, len(sets)))
        for start in range(0, len(users), step):
            dot = counts[start:start + step] @ members
            score = dot / sizes / np.linalg.norm(counts[start:start + step], axis=1)[:, None]
            least = np.partition(score, -k, axis=1)[:, -k] if len(sets) > k else np.zeros(len(score))
            # Scores are rounded to 9 digits later, so nearly equal ones stay.
            row, place = np.nonzero((dot > 0) & (score >= least[:, None] - 1e-8))
            found.append(pd.DataFrame({"user_id": users[start + row], "genre_ids": sets["genre_ids"].to_numpy()[place], "dot": dot[row, place].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"user_id": [], "genre_ids": [], "dot": []})

    return nearest


def nearest_sets(taste: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """(user_id, genre_ids, dot): per user, the k sets of genres closest to their taste and all that tie with them.

    Users are scored in chunks, so pairs of a user and a set only become rows when they are among the closest.
    """
    chunks = max(1, math.ceil(taste.select("user_id").distinct().count() / USERS_PER_CHUNK))
    chunk = F.pmod(F.xxhash64("user_id"), F.lit(chunks)).alias("chunk")
    dealt = sets.crossJoin(taste.sparkSession.range(chunks).select(F.col("id").alias("chunk")))
    return taste.select("*", chunk).groupBy("chunk").cogroup(dealt.groupBy("chunk")).applyInPandas(
        _nearest_sets(k), "user_id long, genre_ids array<int>, dot long")


def recommend_new_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per user, the titles without any rating whose genres are closest to those of the user's liked titles.

    Titles with the same genres score alike, so users are scored against the
    different sets of genres, not against titles.
    """
    ratings, catalogue = tables.ratings(spark, root), merged_titles(spark, root)
    pairs = title_genre_pairs(catalogue, tables.genres(spark, root)).select("item_id", "genre_id")
    liked = ratings.where(F.col("rating").isin(4.0, 5.0) & F.col("user_id").isNotNull()).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    taste = liked.join(pairs, "item_id").groupBy("user_id", "genre_id").agg(F.sum("n").alias("n"))
    length = taste.groupBy("user_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))

    new = pairs.join(ratings.select("item_id").distinct(), "item_id", "left_anti").groupBy("item_id").agg(
        F.array_sort(F.collect_list("genre_id")).alias("genre_ids"))
    best_ids = Window.partitionBy("genre_ids").orderBy("item_id")
    offered = new.withColumn("place", F.row_number().over(best_ids)).where(F.col("place") <= k).drop("place")
    scored = nearest_sets(taste, offered.select("genre_ids").distinct(), k).join(length, "user_id").select(
        "user_id", "genre_ids", F.round(F.col("dot") / (F.col("length") * F.sqrt(F.size("genre_ids"))), 9).alias("score"))
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"))
    near = scored.withColumn("place", F.rank().over(by_score)).where((F.col("place") <= k) & (F.col("score") > 0))
    top = near.join(offered, "genre_ids").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), "item_id")))
    return top.where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


RECOMMEND_NEW_TITLES_SQL = f"""
WITH cat AS ({UPSERT_TITLES_SQL}),
  tg AS (SELECT f.item_id, g.genre_id FROM (SELECT item_id, unnest(genre_flags) AS flag, unnest(range(len(genre_flags))) AS pos FROM cat) f
         JOIN genres g ON g.genre_id = f.pos WHERE f.flag = 1),
  taste AS (SELECT user_id, genre_id, count(*) AS n FROM ratings r JOIN tg ON tg.item_id = r.item_id
            WHERE rating IN (4, 5) AND user_id IS NOT NULL GROUP BY ALL),
  l AS (SELECT user_id, sqrt(sum(n * n)) AS length FROM taste GROUP BY user_id),
  new AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS genres FROM tg
          WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.item_id = tg.item_id)),
  s AS (SELECT taste.user_id, item_id, round(sum(n) / (any_value(length) * sqrt(any_value(genres))), 9) AS score
        FROM taste JOIN new ON new.genre_id = taste.genre_id JOIN l ON l.user_id = taste.user_id GROUP BY taste.user_id, item_id),
  r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s WHERE score > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 10
"""


def taste_vectors(ratings: DataFrame, titles: DataFrame, genres: DataFrame) -> DataFrame:
    """(user_id, n, taste): valid ratings of known titles, and the share of each genre in them by ascending genre id."""
    rows = valid_ratings(ratings).where(F.col("user_id").isNotNull()).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    either = F.explode(F.concat("genre_ids", F.array(F.lit(-1))))
    counted = rows.join(genres_by_title(titles, genres), "item_id").select("user_id", "n", either.alias("genre_id")) \
        .groupBy("user_id", "genre_id").agg(F.sum("n").alias("n"))
    # At most one entry for each genre.
    users = counted.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre_id", "n"))).alias("counts"))
    listed = attach_scalars(users, genres.agg(F.array_sort(F.collect_set(F.col("genre_id").cast("int"))).alias("genre_ids")))
    n = F.col("counts")[F.lit(-1)]
    share = F.transform("genre_ids", lambda g: F.coalesce(F.try_element_at("counts", g), F.lit(0)) / n)
    return listed.select("user_id", n.alias("n"), share.alias("taste"), "genre_ids")


def user_taste_segments(spark: SparkSession, root: str, k: int = 8, core: int = 20, out_dir: str | None = None) -> DataFrame:
    """Put every rater into one of ``k`` segments of similar genre taste.

    Segments are learned by k-means from users with at least ``core`` valid
    ratings; without any there are no rows.  Writes the table
    ``segment_profiles``: per segment and genre, the users and the core users'
    mean share of the genre.
    """
    out_dir = out_dir or scratch_folder(spark, "taste-segments")
    vectors = taste_vectors(tables.ratings(spark, root), tables.titles(spark, root), tables.genres(spark, root))
    users = replace_table(vectors, f"{out_dir}/taste_vectors").withColumn("vector", array_to_vector("taste"))
    learned = users.where(F.col("n") >= core)
    if learned.isEmpty():
        return spark.createDataFrame([], "user_id long, segment int")
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-6, featuresCol="vector", predictionCol="segment").fit(learned)
    placed = model.transform(users)
    shares = placed.select("segment", "user_id", "n", F.explode(F.arrays_zip("genre_ids", "taste")).alias("g"))
    profiles = shares.groupBy("segment", F.col("g.genre_ids").alias("genre_id")).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.when(F.col("n") >= core, F.col("g.taste"))).alias("share"))
    replace_table(profiles, f"{out_dir}/segment_profiles")
    return placed.select("user_id", "segment")

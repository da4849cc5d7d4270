"""Publication of the cleaned ratings as a research data set."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.ingest import GENRE_COUNT
from marquee.operators.ordering import with_row_ordinal
from marquee.plans.quality import complete_members, current_ratings
from marquee.session import checkpoint_root, scratch_folder
from marquee.sources import tables
from marquee.sources.sinks import replace_table, tsv_line


def releasable_ratings(ratings: DataFrame, members: DataFrame, titles: DataFrame, min_ratings: int) -> DataFrame:
    """Current valid ratings of known titles by users with complete demographics and at least ``min_ratings`` of them.

    The current ratings are checkpointed, as they are both counted and returned.
    """
    current = current_ratings(ratings, count_versions=False).where(C.is_valid_rating("rating") & F.col("ts").isNotNull())
    kept = current.join(titles, "item_id", "left_semi").select(
        "user_id", "item_id", F.col("rating").cast("int").alias("rating"), "ts").checkpoint()
    busy = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_ratings)
    return kept.join(busy.join(complete_members(members), "user_id", "left_semi"), "user_id", "left_semi")


def _renumbered(ids: DataFrame, key: str, salt: str, path: str) -> DataFrame:
    """(key, number) of every distinct id in an order that tells nothing about the ids, stored at ``path``."""
    numbered = with_row_ordinal(ids.select(key).distinct(), [F.xxhash64(F.lit(salt), key), key], "number")
    return replace_table(numbered.select(key, "number"), path)


def _piped(*columns: str) -> Column:
    """Fields of a pipe-separated line; a null is an empty field."""
    return F.concat_ws("|", *(F.coalesce(F.regexp_replace(F.col(c).cast("string"), r"[|\r\n]", " "), F.lit("")) for c in columns))


def publish_research_release(spark: SparkSession, root: str, release_dir: str | None = None, map_dir: str | None = None,
                             min_ratings: int = 20) -> DataFrame:
    """Ratings of active users with complete demographics, with users and items renumbered from 1.

    Writes text without headers to ``release_dir``, a folder that holds no release yet:
    ``ratings`` (tab-separated, in random order), ``members`` and ``titles`` (pipe-separated,
    under their new numbers; pipes and line breaks inside a text become spaces), the
    lists ``genres`` and ``occupations``, and the totals in ``info``.  The tables ``users``
    and ``items`` in ``map_dir`` lead back to the original ids and stay outside the release.
    """
    release_dir, map_dir = release_dir or scratch_folder(spark, "research-release"), map_dir or scratch_folder(spark, "research-ids")
    members, titles, salt = tables.members(spark, root), tables.titles(spark, root), uuid.uuid4().hex
    checkpoint_root(spark)
    kept = releasable_ratings(tables.ratings(spark, root), members, titles, min_ratings)
    users = _renumbered(kept, "user_id", salt, f"{map_dir}/users")
    items = _renumbered(kept, "item_id", salt, f"{map_dir}/items")
    released = kept.join(users.withColumnRenamed("number", "user"), "user_id").join(items.withColumnRenamed("number", "item"), "item_id").select(
        F.col("user").alias("user_id"), F.col("item").alias("item_id"), "rating", "ts").checkpoint()

    people = members.distinct().join(users, "user_id").orderBy("number").select(
        _piped("number", "age", "gender", "occupation", "zip_code"))
    flags = F.transform(F.sequence(F.lit(0), F.lit(GENRE_COUNT - 1)), lambda i: F.get("genre_flags", i))  # all fields, also of a title without flags
    works = titles.join(items, "item_id").orderBy("number").select(
        F.concat_ws("|", _piped("number", "title", "release_date", "video_release_date", "url"), F.array_join(flags, "|", "")))
    totals = [(users.count(), "users"), (items.count(), "items"), (released.count(), "ratings")]
    files = {
        "ratings": released.orderBy(F.xxhash64(F.lit(salt), "user_id", "item_id")).select(tsv_line(["user_id", "item_id", "rating", "ts"])),
        "members": people,
        "titles": works,
        "genres": tables.genres(spark, root).orderBy("genre_id").select(_piped("genre", "genre_id")),
        "occupations": tables.occupations(spark, root).orderBy("occupation").select("occupation"),
        "info": spark.createDataFrame(totals, "n long, entity string").coalesce(1).select(F.concat_ws(" ", F.col("n").cast("string"), "entity")),
    }
    for name, lines in files.items():
        lines.write.text(f"{release_dir}/{name}")
    return released

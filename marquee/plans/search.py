"""Search of the catalogue by the words of its titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import attach_scalars
from marquee.sources import tables


def words(text: Column) -> Column:
    """Runs of letters, combining marks and decimal digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def weighted_words(titles: DataFrame) -> DataFrame:
    """(word, item_id, n, weight) of every title: rare words weigh more, and the squares of a title's weights add up to 1."""
    named = titles.select("item_id", words(F.col("title")).alias("words")).where(F.size("words") > 0)
    counted = named.select("item_id", F.explode("words").alias("word")).groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("__titles"))
    raw = F.col("n") * F.log(1 + F.col("__all") / F.col("__titles"))
    weighed = attach_scalars(counted.join(spread, "word"), named.agg(F.count(F.lit(1)).alias("__all"))).withColumn("__raw", raw)
    length = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy("item_id")))
    return weighed.select("word", "item_id", "n", (F.col("__raw") / length).alias("weight"))


def search_titles(index: DataFrame, text: str) -> DataFrame:
    """(item_id, weight) of the titles that have all words of ``text``, highest total weight first."""
    wanted = F.array_distinct(words(F.lit(text)))
    found = index.where(F.array_contains(wanted, F.col("word"))).groupBy("item_id").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("__n"))
    return found.where(F.col("__n") == F.size(wanted)).select("item_id", "weight").orderBy(F.desc("weight"), "item_id")


def index_title_words(spark: SparkSession, root: str) -> DataFrame:
    """The word index of the catalogue, for :func:`search_titles` and as text features of models."""
    return weighted_words(tables.titles(spark, root))


INDEX_TITLE_WORDS_SQL = r"""
WITH t AS (SELECT item_id, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS words FROM titles WHERE title IS NOT NULL),
  c AS (SELECT word, item_id, count(*) AS n FROM (SELECT item_id, unnest(words) AS word FROM t) GROUP BY ALL),
  r AS (SELECT *, n * ln(1 + (SELECT count(*) FROM t WHERE len(words) > 0) / count(*) OVER (PARTITION BY word)) AS raw FROM c)
SELECT word, item_id, n, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM r
"""

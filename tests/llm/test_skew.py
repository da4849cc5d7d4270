"""One key with most rows, on invented tables: work stays spread, results stay whole."""

from pyspark.sql import functions as F

from marquee.llm.components import component_labels
from marquee.llm.repeats import RUNS, compare_runs
from marquee.llm.skew import join_lookup


def test_frequent_keys_stay_where_they_are(spark, tmp_path):
    spark.range(60_000, numPartitions=12).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") + 100).alias("key"), "id").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    lookup = rows.groupBy("key").agg(F.count("*").alias("times"), F.max("id").alias("last"))
    joined = join_lookup(rows, lookup, "key", "times", 60_000)
    assert joined.count() == 60_000 and joined.filter("key = 7").agg(F.min("last"), F.max("last")).first()[:] == (59_999, 59_999)
    hot = [r[1] for r in joined.filter("key = 7").groupBy(F.spark_partition_id()).count().collect()]
    assert len(hot) > 2 and max(hot) < 25_000
    assert join_lookup(rows.limit(0), lookup, "key", "times", 0).count() == 0


def test_star_with_many_links(spark):
    star = spark.range(1, 30_000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(50_000, 50_040).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = component_labels(star.unionByName(chain)).groupBy("label").count().collect()
    assert {tuple(r) for r in labels} == {(0, 30_000), (50_000, 41)}
    assert component_labels(star.limit(0)).count() == 0


def test_short_passage_with_many_surroundings_is_spread(spark):
    # One seed with 40,000 different contents, each of them twice.
    runs = spark.range(80_000, numPartitions=8).selectExpr(
        "5L as seed", "id % 40000 as content", "id as id_key", "0L as text_key", "0 as start", "1 as windows", "0 as anchor", "1 as copies").select(*[c.split()[0] for c in RUNS.split(", ")])
    compared = compare_runs(runs, first_stays=True)
    assert compared.filter("repeated").count() == 40_000 and compared.filter("open").count() == 40_000
    tasks = [r[1] for r in compared.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) < 2.5 * min(tasks) if len(tasks) > 1 else sum(tasks) == 80_000

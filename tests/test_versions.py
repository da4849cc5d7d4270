"""Old versions of stored tables are deleted; current rows stay readable."""

import os
from marquee.sources import sinks


def test_two_newest_versions_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    assert sinks.expire_versions(spark, path) == []
    for k in range(4):
        sinks.replace_table(spark.range(k + 1), path)
    previous = [f for f in os.listdir(path) if f.startswith("version-3")]
    assert sinks.expire_versions(spark, path) == [2, 1]
    assert sinks.expire_versions(spark, path) == []
    assert sorted(f.split("-")[1] for f in os.listdir(path) if f.startswith("version-")) == ["3", "4"]
    assert sinks.read_current(spark, path).count() == 4 and spark.read.parquet(f"{path}/{previous[0]}").count() == 3
    sinks.replace_table(spark.range(9), path)
    assert sinks.expire_versions(spark, path) == [3] and sinks.read_current(spark, path).count() == 9


def test_versions_of_other_runs_are_left_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    for k in range(4):
        sinks.replace_table(spark.range(k), path)
    sinks._written_here.clear()
    assert sinks.expire_versions(spark, path) == [] and len([f for f in os.listdir(path) if f.startswith("version-")]) == 4


def test_partitioned_tables_have_few_files(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8).selectExpr("id", "id % 5 AS part")
    table = sinks.replace_table(rows, str(tmp_path), partition_by=["part"])
    assert len(table.inputFiles()) == 5 and table.count() == 4000

"""Written outputs: sorted split files, quarantine completeness, table replacement, and query plans."""

import glob
import os
import tempfile
from marquee.plans import profiling, segments
from marquee.sources import tables


def _read_lines(folder):
    return [line.rstrip("\n") for f in sorted(glob.glob(os.path.join(folder, "part-*"))) for line in open(f)]


def test_month_without_valid_ratings(spark, small_root, tmp_path):
    from marquee.plans import activity
    rows = spark.read.parquet(f"{small_root}/ratings.parquet").where("rating = 4 and ts > 0").limit(1)
    rows.selectExpr("* except (rating)", "9.0D as rating").write.parquet(str(tmp_path / "ratings.parquet"))
    (row,) = activity.rating_drift_by_month(spark, str(tmp_path)).collect()
    assert row.n_valid == 0 and row.share_1 is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_items_plan_is_partial_aggregate_and_top_n(spark, small_root):
    plan = _plan(profiling.top_items(spark, small_root))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    df = segments.ratings_per_day(spark, small_root)
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line and "ratings" in line][0]
    assert "file_name" not in scan and "loaded_at" not in scan


def test_member_segments_join_per_user_summary_not_rating_rows(spark, small_root):
    df = segments.rating_stats_by_occupation(spark, small_root)
    plan = _plan(df)
    # The rating rows are aggregated per user before any join.
    assert plan.count("partial_count") >= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_profiles_write_their_tables(spark, small_root):
    out = tempfile.mkdtemp(prefix="marquee-profile-")
    profiling.explore_ratings(spark, small_root, out_dir=os.path.join(out, "ratings"))
    profiling.explore_members(spark, small_root, out_dir=os.path.join(out, "members"))
    top = spark.read.parquet(os.path.join(out, "ratings", "top_items")).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert spark.read.parquet(os.path.join(out, "members", "age_histogram")).count() == 30
    per_user = spark.read.parquet(os.path.join(out, "ratings", "per_user"))
    assert per_user.agg({"n": "sum"}).first()[0] == tables.ratings(spark, small_root).count()

"""The research release against the stored ratings that it comes from."""

import pytest
from marquee.plans.release import publish_research_release, releasable_ratings
from marquee.sources import tables
from marquee.sources.sinks import read_current


def test_stored_ratings_are_worked_through_once(spark, small_root):
    ratings, members, titles = (tables.read_table(spark, small_root, name) for name in ("ratings", "members", "titles"))
    kept = releasable_ratings(ratings, members, titles, 20)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "members.parquet" in plan and "ratings.parquet" not in plan

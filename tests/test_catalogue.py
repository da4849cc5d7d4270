"""Tables written by the analysis jobs, and the bounds of taste segments."""

import numpy as np
from pyspark.sql import functions as F

from marquee.plans import tastes
from marquee.sources import tables
from marquee.sources.sinks import read_current


def test_taste_segments_meet_their_bounds(spark, odd_root, tmp_path):
    segment = {r.user_id: r.segment for r in tastes.user_taste_segments(spark, odd_root, out_dir=str(tmp_path)).collect()}
    users = tastes.taste_vectors(tables.ratings(spark, odd_root), tables.titles(spark, odd_root), tables.genres(spark, odd_root)).collect()
    assert len(segment) == len(users) and set(segment) == {u.user_id for u in users}
    core = [u for u in users if u.n >= 20]
    taste = np.array([u.taste for u in core])
    own = np.array([segment[u.user_id] for u in core])
    centres = {s: taste[own == s].mean(axis=0) for s in set(own)}
    spread = sum(((t - centres[s]) ** 2).sum() for t, s in zip(taste, own))
    assert spread <= 0.95 * ((taste - taste.mean(axis=0)) ** 2).sum()
    nearest = [((np.array(u.taste) - centres[segment[u.user_id]]) ** 2).sum() <= min(((np.array(u.taste) - c) ** 2).sum() for c in centres.values()) + 1e-12
               for u in users]
    assert np.mean(nearest) >= 0.9
    profiles = read_current(spark, f"{tmp_path}/segment_profiles")
    assert profiles.select("segment", "n_users").distinct().agg(F.sum("n_users")).first()[0] == len(users)


def test_no_core_users_give_no_segments(spark, odd_root):
    assert tastes.user_taste_segments(spark, odd_root, core=10**9).isEmpty()

"""Sets of genres closest to users' tastes, over small invented counts."""

from marquee.plans import tastes


def test_only_the_closest_sets_become_rows(spark):
    taste = spark.createDataFrame([(1, 0, 9), (1, 1, 1), (2, 2, 4)], "user_id long, genre_id int, n long")
    sets = spark.createDataFrame([([0],), ([0, 1],), ([1],), ([2],), ([3],)], "genre_ids array<int>")
    got = {(r.user_id, tuple(r.genre_ids)): r.dot for r in tastes.nearest_sets(taste, sets, 2).collect()}
    assert got == {(1, (0,)): 9, (1, (0, 1)): 10, (2, (2,)): 4}

"""Sessions across range partitions match a plain sequential pass, including a heavy user."""

import random

from marquee.operators.sessions import session_summary, with_sessions


def test_sessions_match_sequential_count(spark):
    rnd = random.Random(3)
    rows = [(21, rnd.randrange(0, 200000)) for _ in range(600)]          # one heavy user
    rows += [(u, rnd.randrange(0, 50000)) for u in range(1, 30) for _ in range(rnd.randrange(1, 12))]
    rows += [(None, 5), (7, None)]                                        # odd rows are left out
    df = spark.createDataFrame(rows, "user_id bigint, ts bigint")
    got = {(r.user_id, r.ts, r.session) for r in with_sessions(df, "user_id", "ts", 1800, partitions=7).collect()}
    expected = set()
    for u in {u for u, t in rows if u is not None}:
        times = sorted(t for uu, t in rows if uu == u and t is not None)
        sid, prev = 0, None
        for t in times:
            if prev is None or t - prev > 1800:
                sid += 1
            expected.add((u, t, sid))
            prev = t
    assert got == expected


def test_session_summary_median(spark):
    df = spark.createDataFrame([(1, 0), (1, 10), (1, 5000), (1, 5100), (1, 9000), (2, 0)], "user_id bigint, ts bigint")
    out = {r.user_id: tuple(r)[1:] for r in session_summary(with_sessions(df, "user_id", "ts", 1800), "user_id", "ts")
           .collect()}
    # User 1 has sessions of lengths 10, 100 and 0: the median is 10.
    assert out == {1: (5, 3, 10, 5 / 3), 2: (1, 1, 0, 1.0)}

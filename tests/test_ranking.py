"""Distributed ranking and range counting against brute force."""

import random

from tickvault.operators.screener import count_at_least, ranked


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # A third of the rows share one gain, the rest spread with ties and negatives.
    return [(f"S{i:04d}", 0.0 if i % 3 == 0 else float(rnd.randint(-50, 50)) / 4) for i in range(n)]


def test_ranked_matches_sorted_order(spark):
    for seed, n, parts in ((1, 300, 8), (2, 40, 32), (3, 1, 4), (4, 500, 3)):
        rows = _rows(seed, n)
        df = spark.createDataFrame(rows, "symbol string, estimated_gain_3m_percent double")
        got = {r.symbol: r["rank"] for r in ranked(df, partitions=parts).collect()}
        want = {s: i + 1 for i, (s, _) in
                enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
        assert got == want


def test_count_at_least_matches_brute_force(spark):
    points = _rows(4, 200)
    rnd = random.Random(5)
    queries = [(i, None if i % 17 == 0 else rnd.choice([0.0, 2.5, -3.0, 100.0, -100.0,
                                                        float(rnd.randint(-60, 60)) / 4]))
               for i in range(120)]
    p = spark.createDataFrame(points, "symbol string, g double")
    q = spark.createDataFrame(queries, "request_id long, t double")
    got = {r.request_id: r["count"] for r in count_at_least(p, "g", q, "t", buckets=8).collect()}
    for rid, t in queries:
        want = None if t is None else sum(1 for _, g in points if g >= t)
        assert got[rid] == want, (rid, t)


def test_count_at_least_without_points(spark):
    p = spark.createDataFrame([], "symbol string, g double")
    q = spark.createDataFrame([(1, 5.0), (2, None)], "request_id long, t double")
    got = {r.request_id: r["count"] for r in count_at_least(p, "g", q, "t").collect()}
    assert got == {1: 0, 2: None}

"""The daily build changes only the dates that new trades touch, and ends where a full build does."""

import datetime as dt
import os
from collections import Counter

from helpers import assert_same, duck
from tickvault import jobs, schemas
from tickvault.operators import bars, models
from tickvault.plans import daily_build, restatement

NOON = 1771156800000  # 2026-02-15 12:00 UTC
HOUR = 3_600_000
NANOSECONDS = NOON * 1_000_000


def trade(key, price, time, landed, symbol="ZNTQ"):
    return key, symbol, price, 1.0, time, [], landed


def files(folder):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(folder) for name in names}


def test_builds_over_several_landings(spark, scratch):
    day = [dt.datetime(2026, 2, 15 + i, 13) for i in range(5)]
    rows = [trade("a", 10.0, NOON, day[0]), trade("b", 11.0, NOON + 24 * HOUR, day[1]), trade("c", 5.0, NOON, day[1], "GCZU"),
            trade("d", 9.0, NOON - 1, day[3]), trade("e", 12.0, NOON + 1, day[3]), trade("f", None, NOON + 72 * HOUR, day[3])]
    assets = spark.createDataFrame([("ZNTQ", "Z", "Stock")], schemas.ASSET_LIST)

    def build(n, names=assets):
        landed = spark.createDataFrame(rows[:n], schemas.RAW_TRADES)
        report = sorted(tuple(r) for r in daily_build.daily_build(spark, landed, names, scratch).collect())
        assert Counter(restatement.read_bars(spark, f"{scratch}/mart_ohlcv").collect()) == \
            Counter(bars.mart_ohlcv(models.fct_trades(models.stg_trades(landed)), names).collect())
        return report

    noon, morning = dt.datetime(2026, 2, 15, 12), dt.datetime(2026, 2, 15, 11)
    assert build(3) == [(day[0].date(), 1, 1, 0, noon, 1), (day[1].date(), 2, 2, 0, noon, 3)]
    before = files(f"{scratch}/mart_ohlcv")
    # The late trades of the next landing touch one date; the day without a landing has a row as well.
    assert build(6) == [(day[2].date(), 0, 0, 0, None, 3), (day[3].date(), 3, 1, 1, morning, 4)]
    after = files(f"{scratch}/mart_ohlcv")
    kept = {name for name in before if "bar_date=2026-02-16" in name}
    assert kept and all(after[name] == before[name] for name in kept)
    assert build(6) == [] and files(f"{scratch}/mart_ohlcv") == after
    assert build(6, spark.createDataFrame([("ZNTQ", "New name", "Stock")], schemas.ASSET_LIST)) == []


def test_report_matches_reference_sql(spark, sf001, scratch):
    got = jobs.incremental_daily_build(spark, sf001, scratch).toPandas()
    assert_same(got, duck(sf001, daily_build.INCREMENTAL_DAILY_BUILD_SQL))
    assert_same(restatement.read_bars(spark, f"{scratch}/mart_ohlcv").toPandas(), duck(sf001, bars.MART_OHLCV_SQL))


def test_a_long_gap_has_every_hour(spark):
    start, end = dt.datetime(2025, 12, 30, 22), dt.datetime(2026, 1, 3, 1)
    rows = spark.createDataFrame([("A", start, 4.0), ("A", end, 5.0)], "symbol string, window_start timestamp, close double")
    got = bars.hourly_price_trend(rows).orderBy("window_start").collect()
    assert [r.window_start for r in got] == [start + dt.timedelta(hours=i) for i in range(76)]
    assert [r.change_percent for r in got] == [None, *[0.0] * 74, 25.0]

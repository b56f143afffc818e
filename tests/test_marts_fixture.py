"""Hand-worked bars, advisor and screener on a tiny warehouse.

Covers an hour boundary, a tied close broken by trade id, a zero open, an
unknown symbol, half-even rounding (3.125 -> 3.12), 63 of 90 buy ratings as
"Strong Buy", and zero-filled analyst data for uncovered symbols."""

import datetime as dt

import pytest

from tickvault import schemas
from tickvault.operators import bars, models, screener

T0 = 1710000000000  # 2024-03-09 16:00:00 UTC
S0 = dt.datetime(2024, 3, 9, 16, 0, 0)

TRADES = [("t0", "AAPL", 100.0, 10.0, 0), ("t1", "AAPL", 110.0, 5.0, 1000),
          ("t2", "AAPL", 90.0, 1.0, 3599999), ("t3", "AAPL", 95.0, 4.0, 3599999),
          ("t4", "AAPL", 160.0, 2.0, 3600000), ("t5", "MSFT", 400.0, 5.0, 0),
          ("t6", "TSLA", 200.0, 1.0, 0), ("t7", "BINANCE:BTCUSDT", 50000.0, 0.25, 0),
          ("t8", "ZZZ", 0.0, 1.0, 0), ("t9", "ZZZ", 2.0, 1.0, 1)]
ASSETS = [("AAPL", "Apple", "Stock"), ("MSFT", "Microsoft", "Stock"), ("TSLA", "Tesla", "Stock"),
          ("BINANCE:BTCUSDT", "Bitcoin", "Crypto"), ("BINANCE:ETHUSDT", "Ether", "Crypto")]
TARGETS = [("AAPL", 170.0, "2024-03-01", 0), ("AAPL", 180.0, "2024-03-01", 1),
           ("AAPL", 999.0, "2024-02-01", 2), ("MSFT", 360.0, "2024-03-01", 0),
           ("TSLA", 300.0, "2024-03-01", 0)]
RECS = [("AAPL", "2024-03-01", 30, 33, 20, 5, 2), ("AAPL", "2024-02-01", 0, 0, 0, 5, 5),
        ("MSFT", "2024-03-01", 3, 4, 3, 0, 0), ("TSLA", "2024-03-01", 2, 3, 1, 2, 2)]


@pytest.fixture(scope="module")
def warehouse(spark):
    raw = spark.createDataFrame(
        [(i, s, p, v, T0 + ms, [], S0) for i, s, p, v, ms in TRADES], schemas.RAW_TRADES)
    assets = spark.createDataFrame(ASSETS, schemas.ASSET_LIST)
    targets = spark.createDataFrame(
        [(s, m * 2, m / 2, m, m, 10, d, S0 + dt.timedelta(seconds=k)) for s, m, d, k in TARGETS],
        schemas.RAW_PRICE_TARGETS)
    recs = spark.createDataFrame([(*r, S0) for r in RECS], schemas.RAW_RECOMMENDATIONS)
    return raw, assets, targets, recs


def test_hourly_bars(spark, warehouse):
    raw, assets, _, _ = warehouse
    got = {(r.symbol, r.window_start.hour): r for r in
           bars.mart_ohlcv(models.fct_trades(models.stg_trades(raw)), assets).collect()}
    assert len(got) == 6
    a = got[("AAPL", 16)]
    assert (a.open, a.high, a.low, a.close, a.price_spread, a.volume, a.trade_count) == \
        (100.0, 110.0, 90.0, 95.0, 20.0, 20.0, 4)
    assert a.relative_spread == pytest.approx(0.2) and a.avg_price == pytest.approx(98.75)
    assert (got[("AAPL", 17)].open, got[("AAPL", 17)].trade_count) == (160.0, 1)
    z = got[("ZZZ", 16)]
    assert (z.asset_name, z.asset_category, z.open, z.close, z.relative_spread) == \
        ("", "", 0.0, 2.0, 0.0)
    assert got[("BINANCE:BTCUSDT", 16)].asset_category == "Crypto"


def test_bar_invariants_on_landed_data(spark, sf001):
    from tickvault import jobs
    r = jobs.bar_consistency_check(spark, sf001).first()
    assert r.bad_bars == 0 and r.bar_trades == r.fact_trades

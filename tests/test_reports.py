"""Hand-worked rows for the operational reports, category totals and advice per day.

Covers a delay of exactly one hour, a trade stamped after it landed, a symbol written
with a no-break space, symbols without prices, and a late trade that must not win."""

from datetime import date, datetime, timezone

import pytest

from tickvault import schemas
from tickvault.operators import reports
from tickvault.plans import history

ODD = "\u00a0aapl "
SECOND = datetime(2026, 2, 2, 0, 0, 30)


def ms(*time):
    return int(datetime(*time, tzinfo=timezone.utc).timestamp() * 1000)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def raw(spark):
    trades = [("a", "AAPL", 10.0, ms(2026, 2, 1, 23, 59), SECOND),
              ("b", "AAPL", None, ms(2026, 2, 1, 23, 0, 30), SECOND),
              ("c", ODD, 5.0, ms(2026, 2, 1, 23, 0, 29, 500_000), SECOND),
              ("d", "X:Y", 7.0, ms(2026, 2, 2, 10), datetime(2026, 2, 3, 10, 0, 59)),
              ("e", "ZZZ", None, ms(2026, 2, 3, 10, 1, 5), datetime(2026, 2, 3, 10, 1))]
    return spark.createDataFrame([(i, s, p, 1.0, t, [], landed) for i, s, p, t, landed in trades], schemas.RAW_TRADES)


@pytest.fixture(scope="module")
def assets(spark):
    return spark.createDataFrame([("AAPL", "Apple", "Stock"), ("MSFT", "Microsoft", "Stock")], schemas.ASSET_LIST)


def test_late_arrivals(raw):
    got = rows(reports.late_arrival_report(raw), "ingest_date", "rows", "late_rows", "max_lag_seconds")
    assert got == {(date(2026, 2, 2), 3, 1, 3600), (date(2026, 2, 3), 2, 1, 86459)}


def test_landings_by_minute(raw):
    got = rows(reports.ingest_volume_by_minute(raw), "minute_start", "landed_rows", "symbols", "late_rows")
    assert got == {(datetime(2026, 2, 2), 3, 2, 1), (datetime(2026, 2, 3, 10), 1, 1, 1), (datetime(2026, 2, 3, 10, 1), 1, 1, 0)}


def test_unknown_symbols(raw, assets):
    got = rows(reports.unknown_symbol_report(raw, assets), "symbol", "trades", "first_trade", "listed_after_cleanup")
    assert got == {(ODD, 1, datetime(2026, 2, 1, 23, 0, 29, 500_000), True), ("X:Y", 1, datetime(2026, 2, 2, 10), False),
                   ("ZZZ", 1, datetime(2026, 2, 3, 10, 1, 5), False)}


def test_coverage_gaps(spark, raw, assets):
    targets = spark.createDataFrame([("AAPL",)], "symbol string")
    ratings = spark.createDataFrame([("X:Y",), ("MSFT",)], "symbol string")
    got = rows(reports.analyst_coverage_gaps(raw, targets, ratings, assets), "symbol", "listed", "has_target", "has_rating", "is_pair")
    assert got == {("AAPL", True, True, False, False), (ODD, False, False, False, False), ("X:Y", False, False, True, True)}


def test_category_totals(spark):
    first, second = datetime(2026, 2, 2, 9), datetime(2026, 2, 2, 10)
    bars = spark.createDataFrame([("Stock", "A", first, 1.5, 2), ("Stock", "A", second, 2.0, 1), ("Stock", "B", first, 0.5, 4),
                                  ("", "Z", first, 1.0, 1)],
                                 "asset_category string, symbol string, window_start timestamp, volume double, trade_count long")
    assert rows(reports.category_kpi_totals(bars), "asset_category", "total_volume", "trade_count", "symbols", "bars") == {
        ("Stock", 4.0, 7, 2, 3), ("", 1.0, 1, 1, 1)}
    assert rows(reports.category_hourly_totals(bars), "asset_category", "window_start", "volume", "trade_count", "active_symbols") == {
        ("Stock", first, 2.0, 6, 2), ("Stock", second, 2.0, 1, 1), ("", first, 1.0, 1, 1)}


def test_advice_on_each_day(spark):
    trades = [("a", 10.0, ms(2026, 2, 1, 12), datetime(2026, 2, 1, 12)), ("b", 99.0, ms(2026, 2, 1, 11), datetime(2026, 2, 2, 9)),
              ("c", 20.0, ms(2026, 2, 3, 8), datetime(2026, 2, 3, 8))]
    raw = spark.createDataFrame([(i, "A", p, 1.0, t, [], landed) for i, p, t, landed in trades], schemas.RAW_TRADES)
    targets = spark.createDataFrame([("A", 30.0, 5.0, 15.0, 15.0, 3, "2026-02-02", datetime(2026, 2, 2, 9))], schemas.RAW_PRICE_TARGETS)
    ratings = spark.createDataFrame([], schemas.RAW_RECOMMENDATIONS)
    got = rows(history.daily_advisor_history(raw, targets, ratings), "as_of_date", "current_price", "target_median",
               "upside_potential_percent", "estimated_gain_3m_percent", "consensus_rating")
    assert got == {(date(2026, 2, 1), 10.0, 0.0, 0.0, 0.0, "Hold"), (date(2026, 2, 2), 10.0, 15.0, 50.0, 12.5, "Hold"),
                   (date(2026, 2, 3), 20.0, 15.0, -25.0, -6.25, "Hold")}

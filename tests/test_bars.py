"""Bars over folded symbols and the hourly price line, on hand-worked rows."""

import datetime as dt

from tickvault.operators import bars


def at(hour, minute=0):
    return dt.datetime(2026, 2, 3, hour, minute)


def fact(spark, *rows):
    return spark.createDataFrame([(f"k{i}", s, p, v, t, t) for i, (s, p, v, t) in enumerate(rows)],
                                 "trade_key string, symbol string, price double, volume double, trade_timestamp timestamp, "
                                 "ingested_at timestamp")


def test_spellings_fold_into_the_listed_symbol(spark):
    assets = spark.createDataFrame([("AB", "Ab Inc", "Stock"), ("cd", "Low", "Stock")], "symbol string, asset_name string, category string")
    trades = fact(spark, ("AB", 2.0, 1.0, at(1, 5)), (" ab\u2003", 1.0, 2.0, at(1, 1)), ("Ab", 4.0, 3.0, at(1, 9)), ("cd", 5.0, 1.0, at(1)),
                  (" zz", 6.0, 1.0, at(1)), ("AB", None, 1.0, at(1)))
    got = {r.symbol: r for r in bars.symbol_alias_bars(trades, assets).collect()}
    assert set(got) == {"AB", "cd", " zz"}
    b = got["AB"]
    assert (b.open, b.high, b.low, b.close, b.volume, b.trade_count, b.folded_trades, b.asset_name) == (1.0, 4.0, 1.0, 4.0, 6.0, 3, 2, "Ab Inc")
    assert got["cd"].folded_trades == 0 and got[" zz"].asset_name == ""


def test_price_line_has_no_gaps(spark):
    table = spark.createDataFrame([("A", at(1), 10.0), ("A", at(4), 15.0), ("A", at(5), 0.0), ("A", at(6), 3.0)],
                                  "symbol string, window_start timestamp, close double")
    got = [tuple(r)[1:] for r in bars.hourly_price_trend(table).orderBy("window_start").collect()]
    assert got == [(at(1), 10.0, True, None), (at(2), 10.0, False, 0.0), (at(3), 10.0, False, 0.0), (at(4), 15.0, True, 50.0),
                   (at(5), 0.0, True, -100.0), (at(6), 3.0, True, None)]

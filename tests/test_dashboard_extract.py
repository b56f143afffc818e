"""The dashboard's files: few enough candles, every trade in them, and values that read back."""

import os
from collections import Counter

import pytest

from helpers import assert_same, duck
from tickvault import jobs, schemas
from tickvault.operators import candles, models
from tickvault.plans import extract, storage

START = 1770001200000  # 2026-02-02 03:00 UTC
HOUR = 3_600_000


def trades(spark, *rows):
    made = [(f"k{i}", symbol, price, 1.0, time, [], None) for i, (symbol, price, time) in enumerate(rows)]
    return models.fct_trades(models.stg_trades(spark.createDataFrame(made, schemas.RAW_TRADES)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candles_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(jobs.dashboard_extract(spark, path).toPandas(), duck(path, candles.PRICE_CANDLES_SQL))


def test_candles_grow_with_the_history(spark):
    assets = spark.createDataFrame([], schemas.ASSET_LIST)
    fact = trades(spark, ("A", 5.0, START), ("A", 9.0, START + 1), ("A", 1.0, START + HOUR), ("A", 3.0, START + 2 * HOUR),
                  ("A", 4.0, START + 4 * HOUR), ("B", 2.0, START), ("B", 2.5, START + HOUR), ("A", 7.0, START * 1_000_000))
    got = {(r.symbol, r.candle_start and r.candle_start.hour): r for r in candles.price_candles(fact, assets, 3).collect()}
    # Five hours of A need candles of two hours; the two hours of B stay as they are.
    assert {k: (r.candle_hours, r.open, r.high, r.low, r.close, r.trade_count, r.avg_price) for k, r in got.items()} == {
        ("A", 3): (2, 5.0, 9.0, 1.0, 1.0, 3, 5.0), ("A", 5): (2, 3.0, 3.0, 3.0, 3.0, 1, 3.0), ("A", 7): (2, 4.0, 4.0, 4.0, 4.0, 1, 4.0),
        ("A", None): (2, 7.0, 7.0, 7.0, 7.0, 1, 7.0), ("B", 3): (1, 2.0, 2.0, 2.0, 2.0, 1, 2.0), ("B", 4): (1, 2.5, 2.5, 2.5, 2.5, 1, 2.5)}


def test_files_read_back_with_the_same_values(spark, scratch):
    names = [" Ab, Inc ", 'The "Q" \\ Co', "Zoë 漢字　", "two\r\nlines", "", " ", '"', "\\", "#x", None]
    symbols = [f" s{i} " for i in range(len(names))]
    assets = spark.createDataFrame(list(zip(symbols, names, names, strict=True)), schemas.ASSET_LIST)
    table = candles.price_candles(trades(spark, *((s, 0.1 + i, START + i) for i, s in enumerate(symbols))), assets)
    advice = table.select("symbol", "asset_name", "close")
    written = extract.publish_extract(spark, table, advice, scratch)
    assert Counter(written.collect()) == Counter(table.collect())
    version = storage.current_version(spark, scratch)
    assert Counter(extract.read_csv(spark, f"{version}/mart_investment_advisor", advice.schema).collect()) == Counter(advice.collect())


def test_an_extract_that_fails_leaves_the_earlier_one(spark, scratch):
    table = candles.price_candles(trades(spark, ("A", 5.0, START)), spark.createDataFrame([], schemas.ASSET_LIST))
    extract.publish_extract(spark, table, table, scratch)
    before = storage.current_version(spark, scratch)
    with pytest.raises(Exception, match="made up"):
        extract.publish_extract(spark, table, table.selectExpr("CAST(raise_error('made up') AS string) AS x"), scratch)
    assert storage.current_version(spark, scratch) == before


def test_totals_in_the_extract_count_every_trade(spark, sf001, scratch):
    jobs.dashboard_extract(spark, sf001, scratch)
    folder = storage.current_version(spark, f"{scratch}/dashboard_extract")
    want = jobs.asset_kpi_totals(spark, sf001)
    assert_same(extract.read_csv(spark, f"{folder}/asset_kpi_totals", want.schema).toPandas(), want.toPandas())

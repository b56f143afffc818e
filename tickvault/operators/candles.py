"""Candles: each symbol's whole price history in as many bars as one chart can draw.

All candles of a symbol are equally long, and only as long as its history needs.  Trades
are first reduced to hourly parts, so that what meets for one symbol grows with the hours
of its history and not with its trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.functions.timefn import hour_bucket
from tickvault.operators.bars import MART_OHLCV_SQL, ohlcv, with_spreads
from tickvault.operators.joins import attach_assets
from tickvault.operators.models import USABLE_TRADES_SQL

CHART_CANDLES = 200
CANDLE_COLUMNS = ["symbol", "asset_name", "asset_category", "candle_start", "candle_hours", "open", "high", "low", "close",
                  "price_spread", "relative_spread", "volume", "trade_count", "avg_price"]


def price_candles(fact: DataFrame, assets: DataFrame, most: int = CHART_CANDLES) -> DataFrame:
    """At most ``most`` candles for each symbol, from its first traded hour on.

    ``avg_price`` is the mean over trades.  Trades whose time no timestamp can hold have a
    candle of their own, without a start."""
    hours = ohlcv(fact, hour_bucket("trade_timestamp"), "hour", [F.sum("price").alias("total")])
    symbol = Window.partitionBy("symbol")
    first, last = (F.unix_seconds(pick("hour").over(symbol)) for pick in (F.min, F.max))
    sized = (hours.withColumn("first", first)
             .withColumn("candle_hours", F.coalesce(F.ceil(((last - F.col("first")) / 3600 + 1) / most), F.lit(1)).cast("bigint")))
    length = F.col("candle_hours") * 3600
    since = F.unix_seconds("hour") - F.col("first")
    start = F.timestamp_seconds(F.col("first") + since - since % length)
    candles = (sized.groupBy("symbol", "candle_hours", start.alias("candle_start"))
               .agg(F.min_by("open", "hour").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                    F.max_by("close", "hour").alias("close"), F.sum("volume").alias("volume"),
                    F.sum("trade_count").alias("trade_count"), (F.sum("total") / F.sum("trade_count")).alias("avg_price"),
                    F.first("open").alias("any_open"), F.first("close").alias("any_close")))
    # Without an hour there is one part only, and nothing to order it by.
    filled = candles.withColumn("open", F.coalesce("open", "any_open")).withColumn("close", F.coalesce("close", "any_close"))
    return with_spreads(attach_assets(filled, assets)).select(*CANDLE_COLUMNS)


# Reference SQL (DuckDB).
PRICE_CANDLES_SQL = f"""
WITH spans AS (
    SELECT symbol, min(window_start) AS first_hour,
           ceil((date_diff('hour', min(window_start), max(window_start)) + 1) / {CHART_CANDLES}.0)::BIGINT AS candle_hours
    FROM ({MART_OHLCV_SQL}) GROUP BY symbol),
trades AS (
    SELECT t.*, candle_hours, first_hour
             + to_hours((date_diff('hour', first_hour, date_trunc('hour', trade_timestamp)) // candle_hours * candle_hours)::INT)
             AS candle_start
    FROM ({USABLE_TRADES_SQL}) t JOIN spans USING (symbol)),
candles AS (
    SELECT symbol, candle_start, candle_hours,
           arg_min(price, struct_pack(t := trade_timestamp, k := trade_key)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, struct_pack(t := trade_timestamp, k := trade_key)) AS close,
           sum(volume) AS volume, count(*)::BIGINT AS trade_count, avg(price) AS avg_price
    FROM trades GROUP BY ALL)
SELECT c.symbol, coalesce(asset_name, '') AS asset_name, coalesce(category, '') AS asset_category, candle_start, candle_hours,
       open, high, low, close, high - low AS price_spread,
       CASE WHEN open > 0 THEN (high - low) / open ELSE 0.0 END AS relative_spread, volume, trade_count, avg_price
FROM candles c LEFT JOIN asset_list a ON a.symbol = c.symbol"""

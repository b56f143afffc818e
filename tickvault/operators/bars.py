"""Open-high-low-close-volume bars.

A bar is one (symbol, time bucket) with at least one trade.  Open and close
are the prices of the first and last trade ordered by (trade time, trade id):
trades can share a millisecond, and the id makes the order total.  All bar
measures are plain aggregates, so Spark combines them map-side before the
shuffle and a symbol holding a third of all trades still reaches the reducer
as one partial row per map task and bucket.

The bar table has a partition for each UTC date, clustered by (asset_category, symbol,
window_start).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.functions import metrics as M
from tickvault.functions.timefn import hour_bucket, minute_bucket
from tickvault.operators.joins import attach_assets, clean_symbol
from tickvault.operators.models import usable_trades

MART_OHLCV_COLUMNS = ["symbol", "asset_name", "asset_category", "window_start", "open", "high",
                      "low", "close", "price_spread", "relative_spread", "volume", "trade_count",
                      "avg_price"]
BAR_MEASURES = ["open", "high", "low", "close", "volume", "trade_count", "avg_price"]
MART_OHLCV_SORT = ["asset_category", "symbol", "window_start"]
#: The bar table is partitioned by this column, the UTC date of the bar's hour.
BAR_DATE = "bar_date"


def trade_order(ts: str = "trade_timestamp", key: str = "trade_key") -> Column:
    return F.struct(F.col(ts), F.col(key))


def bar_aggregates(ts: str = "trade_timestamp", key: str = "trade_key") -> list[Column]:
    order = trade_order(ts, key)
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.avg("price").alias("avg_price"),
    ]


def ohlcv(fact: DataFrame, bucket: Column, bucket_name: str = "window_start",
          extra: list[Column] | None = None) -> DataFrame:
    """Bars of usable fact rows grouped by symbol and ``bucket``."""
    return (usable_trades(fact)
            .groupBy("symbol", bucket.alias(bucket_name))
            .agg(*bar_aggregates(), *(extra or [])))


def with_spreads(bars: DataFrame) -> DataFrame:
    return (bars.withColumn("price_spread", M.price_spread("high", "low"))
            .withColumn("relative_spread", M.relative_spread("high", "low", "open")))


def finish_hourly(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Spreads, asset name and category, in the bar table's column order.

    Bars are aggregated before the join: the asset list has unique symbols,
    so joining after grouping gives the same rows and joins far fewer."""
    return with_spreads(attach_assets(bars, assets)).select(*MART_OHLCV_COLUMNS)


def mart_ohlcv(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Hourly bars per traded symbol with asset name and category ("" when unlisted)."""
    return finish_hourly(ohlcv(fact, hour_bucket("trade_timestamp")), assets)


def daily_ohlcv(fact: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC trade date, same rules as the hourly bars."""
    return (ohlcv(fact, F.to_date("trade_timestamp"), "trade_date")
            .select("symbol", "trade_date", *BAR_MEASURES))


def minute_ohlcv(fact: DataFrame) -> DataFrame:
    """Minute bars per symbol."""
    return (ohlcv(fact, minute_bucket("trade_timestamp"))
            .select("symbol", "window_start", *BAR_MEASURES))


def symbol_alias_bars(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Hourly bars with mis-spelled symbols folded into the listed symbol they stand for.

    A symbol that is not listed, but is once trimmed and upper-cased, belongs to that
    listed symbol; ``folded_trades`` counts a bar's trades stored under another spelling.
    Trades are first reduced to one row per stored symbol and hour, so that the asset
    list is only joined with those."""
    order, price = trade_order(), F.col("price")
    parts = (usable_trades(fact).groupBy("symbol", hour_bucket("trade_timestamp").alias("window_start"))
             .agg(F.min(F.struct(order.alias("o"), price.alias("p"))).alias("first"),
                  F.max(F.struct(order.alias("o"), price.alias("p"))).alias("last"), F.max("price").alias("high"),
                  F.min("price").alias("low"), F.sum("volume").alias("volume"), F.sum("price").alias("total"),
                  F.count(F.lit(1)).alias("n")))
    listed = assets.select(F.col("symbol").alias("listed")).distinct()
    clean = clean_symbol("symbol")
    spelled = (parts.select("symbol").distinct().join(listed, F.col("symbol") == F.col("listed"), "left_anti")
               .join(listed, clean == F.col("listed")))
    folded = F.coalesce("listed", "symbol")
    merged = (parts.join(spelled, "symbol", "left").withColumn("folded", F.when(F.col("listed").isNotNull(), F.col("n")).otherwise(0))
              .groupBy(folded.alias("symbol"), "window_start")
              .agg(F.min("first").getField("p").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                   F.max("last").getField("p").alias("close"), F.sum("volume").alias("volume"), F.sum("n").alias("trade_count"),
                   (F.sum("total") / F.sum("n")).alias("avg_price"), F.sum("folded").cast("bigint").alias("folded_trades")))
    return with_spreads(attach_assets(merged, assets)).select(*MART_OHLCV_COLUMNS, "folded_trades")


def hourly_price_trend(bars: DataFrame) -> DataFrame:
    """Closing price and its change for every hour from a symbol's first to its last bar.

    An hour without trades keeps the last close.  ``change_percent`` compares with the hour
    before; it is null in the first hour and after a close of 0 or less.  Bars without an
    hour have no place in the line.  Gaps are filled day by day and then hour by hour, so
    that no row holds all hours of a long one."""
    order = Window.partitionBy("symbol").orderBy("window_start")
    hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("window_start").over(order) - hour, "window_start")
    spans = bars.where("window_start IS NOT NULL").select(
        "symbol", "close", F.lag("close").over(order).alias("before"), F.col("window_start").alias("bar"), until.alias("until"))
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("bar"), F.to_date("until"), F.expr("INTERVAL 1 DAY"))))
    midnight = F.col("day").cast("timestamp")
    rows = days.select("symbol", "close", "before", "bar", F.explode(F.sequence(
        F.greatest("bar", midnight), F.least("until", midnight + F.expr("INTERVAL 23 HOURS")), hour)).alias("window_start"))
    traded = F.col("window_start") == F.col("bar")
    last = F.when(traded, F.col("before")).otherwise(F.col("close"))
    return rows.select("symbol", "window_start", "close", traded.alias("traded"),
                       F.when(last > 0, (F.col("close") - last) / last * 100).alias("change_percent"))


def bar_consistency(bars: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: bar count, internally inconsistent bars, and whether the bars
    account for every usable fact row."""
    bad = ((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
           | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high"))
           | (F.col("price_spread") != F.col("high") - F.col("low"))
           | (F.col("trade_count") < 1))
    summary = bars.agg(F.count(F.lit(1)).alias("bars"),
                       F.count_if(F.coalesce(bad, F.lit(True))).alias("bad_bars"),
                       F.coalesce(F.sum("trade_count"), F.lit(0)).cast("bigint").alias("bar_trades"))
    fact_trades = usable_trades(fact).count()
    return summary.withColumn("fact_trades", F.lit(fact_trades).cast("bigint"))


# Reference SQL (DuckDB).  Bars of usable trades per symbol and bucket.
def bars_sql(bucket: str, name: str = "window_start", where: str = "TRUE") -> str:
    from tickvault.operators.models import USABLE_TRADES_SQL
    return f"""
SELECT symbol, {bucket} AS {name},
       arg_min(price, struct_pack(t := trade_timestamp, k := trade_key)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(t := trade_timestamp, k := trade_key)) AS close,
       sum(volume) AS volume, count(*)::BIGINT AS trade_count, avg(price) AS avg_price
FROM ({USABLE_TRADES_SQL}) WHERE {where}
GROUP BY ALL"""


def mart_ohlcv_sql(where: str = "TRUE") -> str:
    return f"""
SELECT b.symbol, coalesce(a.asset_name, '') AS asset_name,
       coalesce(a.category, '') AS asset_category, window_start, open, high, low, close,
       high - low AS price_spread,
       CASE WHEN open > 0 THEN (high - low) / open ELSE 0.0 END AS relative_spread,
       volume, trade_count, avg_price
FROM ({bars_sql("date_trunc('hour', trade_timestamp)", where=where)}) b
LEFT JOIN asset_list a ON a.symbol = b.symbol"""


MART_OHLCV_SQL = mart_ohlcv_sql()

DAILY_OHLCV_SQL = f"""
SELECT symbol, trade_date, open, high, low, close, volume, trade_count, avg_price
FROM ({bars_sql("CAST(trade_timestamp AS DATE)", "trade_date")})"""

MINUTE_OHLCV_SQL = f"""
SELECT symbol, window_start, open, high, low, close, volume, trade_count, avg_price
FROM ({bars_sql("date_trunc('minute', trade_timestamp)")})"""

BAR_CONSISTENCY_SQL = f"""
SELECT count(*)::BIGINT AS bars,
       count(*) FILTER (WHERE low > open OR open > high OR low > close OR close > high
                        OR price_spread <> high - low OR trade_count < 1)::BIGINT AS bad_bars,
       coalesce(sum(trade_count), 0)::BIGINT AS bar_trades,
       (SELECT count(*) FROM raw_trades WHERE price IS NOT NULL AND volume IS NOT NULL)::BIGINT
         AS fact_trades
FROM ({MART_OHLCV_SQL})"""

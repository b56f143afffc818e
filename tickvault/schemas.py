"""Declared schemas of every landed and built table.

Nothing is inferred: readers pass these schemas so a changed file cannot
silently change a column type.
"""

from pyspark.sql import types as T

RAW_TRADES = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_PRICE_TARGETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("target_high", T.DoubleType()),
    T.StructField("target_low", T.DoubleType()),
    T.StructField("target_mean", T.DoubleType()),
    T.StructField("target_median", T.DoubleType()),
    T.StructField("number_of_analyst", T.IntegerType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_RECOMMENDATIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("strong_buy", T.IntegerType()),
    T.StructField("buy", T.IntegerType()),
    T.StructField("hold", T.IntegerType()),
    T.StructField("sell", T.IntegerType()),
    T.StructField("strong_sell", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TRADE_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ANALYST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The asset list is a header CSV in production; every column is text.
ASSET_LIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

SCREENER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("target_pct", T.DoubleType()),
])

FCT_TRADES = T.StructType([
    T.StructField("trade_key", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_timestamp", T.TimestampType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

# Hourly bars as published.
MART_OHLCV = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("asset_category", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "price_spread",
                                                 "relative_spread", "volume")],
    T.StructField("trade_count", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
])

TABLES = {
    "raw_trades": RAW_TRADES,
    "raw_price_targets": RAW_PRICE_TARGETS,
    "raw_recommendations": RAW_RECOMMENDATIONS,
    "trade_frames": TRADE_FRAMES,
    "analyst_responses": ANALYST_RESPONSES,
    "asset_list": ASSET_LIST,
    "screener_requests": SCREENER_REQUESTS,
}

# The three raw tables the ingest jobs own, in creation order.
RAW_TABLES = {
    "raw_trades": RAW_TRADES,
    "raw_price_targets": RAW_PRICE_TARGETS,
    "raw_recommendations": RAW_RECOMMENDATIONS,
}

"""Staging views, the asset dimension and the trade fact.

Staging is a projection over the raw tables (no filter, no dedup): the one
change is the epoch-millisecond trade time turned into a timestamp.  The fact
renames ``trade_id`` to ``trade_key``; it is not a hash, because identical
ticks are separate trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.timefn import epoch_ms_to_timestamp


def stg_trades(raw_trades: DataFrame) -> DataFrame:
    return raw_trades.select(
        "trade_id", "symbol", "price", "volume",
        epoch_ms_to_timestamp("timestamp").alias("trade_timestamp"),
        "conditions", "ingested_at")


def stg_price_targets(raw: DataFrame) -> DataFrame:
    return raw.select("symbol", "target_high", "target_low", "target_mean", "target_median",
                      "number_of_analyst", "last_updated", "ingested_at")


def stg_recommendations(raw: DataFrame) -> DataFrame:
    return raw.select("symbol", "period", "strong_buy", "buy", "hold", "sell", "strong_sell",
                      "ingested_at")


def dim_assets(asset_list: DataFrame) -> DataFrame:
    """symbol, asset_name, category copied exactly (no trimming)."""
    return asset_list.select("symbol", "asset_name", "category")


def fct_trades(stg: DataFrame) -> DataFrame:
    return stg.select(F.col("trade_id").alias("trade_key"), "symbol", "price", "volume",
                      "trade_timestamp", "conditions", "ingested_at")


def usable_trades(fact: DataFrame) -> DataFrame:
    """Fact rows that can enter a bar: price and volume present.  Replayed
    rows are kept and counted every time."""
    return fact.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())


# Reference SQL (DuckDB, over the landed tables registered as views by name).
STG_TRADES_SQL = """
SELECT trade_id, symbol, price, volume, epoch_ms(timestamp) AS trade_timestamp, conditions,
       ingested_at
FROM raw_trades"""

FCT_TRADES_SQL = """
SELECT trade_id AS trade_key, symbol, price, volume, epoch_ms(timestamp) AS trade_timestamp,
       conditions, ingested_at
FROM raw_trades"""

STG_PRICE_TARGETS_SQL = """
SELECT symbol, target_high, target_low, target_mean, target_median, number_of_analyst,
       last_updated, ingested_at
FROM raw_price_targets"""

STG_RECOMMENDATIONS_SQL = """
SELECT symbol, period, strong_buy, buy, hold, sell, strong_sell, ingested_at
FROM raw_recommendations"""

DIM_ASSETS_SQL = "SELECT symbol, asset_name, category FROM asset_list"

# Usable trades in fact form: the input of every bar.
USABLE_TRADES_SQL = f"""
SELECT * FROM ({FCT_TRADES_SQL}) WHERE price IS NOT NULL AND volume IS NOT NULL"""

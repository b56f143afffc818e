"""Dashboard totals and operational reports over trades, bars and analyst data.

Every report is a grouped aggregate (combined map-side, so a hot symbol does
not make a hot reducer) or a join against a per-symbol side that is itself
an aggregate or the size-checked asset list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.timefn import epoch_ms_to_timestamp, hour_bucket, ingest_lag_ms, minute_bucket
from tickvault.operators.joins import clean_symbol, sized_broadcast
from tickvault.operators.models import usable_trades
from tickvault.operators.screener import top_k

LATE_MS = 3_600_000  # a trade landing more than an hour after it happened is late


def asset_kpi_totals(trades: DataFrame) -> DataFrame:
    """Total volume and trade count per symbol over usable trades (raw or
    fact rows); equal to summing the hourly bars."""
    return (usable_trades(trades).groupBy("symbol")
            .agg(F.sum("volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("trade_count")))


def top_symbols_by_trades(kpis: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("trade_count").desc(), F.col("symbol").asc()]
    return top_k(kpis, k, order).select("rank", "symbol", "trade_count", "total_volume")


def category_kpi_totals(bars: DataFrame) -> DataFrame:
    return (bars.groupBy("asset_category")
            .agg(F.sum("volume").alias("total_volume"),
                 F.sum("trade_count").cast("bigint").alias("trade_count"),
                 F.countDistinct("symbol").alias("symbols"),
                 F.count(F.lit(1)).alias("bars")))


def category_hourly_totals(bars: DataFrame) -> DataFrame:
    return (bars.groupBy("asset_category", "window_start")
            .agg(F.sum("volume").alias("volume"),
                 F.sum("trade_count").cast("bigint").alias("trade_count"),
                 F.countDistinct("symbol").alias("active_symbols")))


def most_volatile_hours(bars: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("relative_spread").desc(), F.col("symbol").asc(),
             F.col("window_start").asc()]
    return top_k(bars, k, order).select("rank", "symbol", "window_start", "relative_spread",
                                        "price_spread", "open", "trade_count")


def symbol_activity_span(fact: DataFrame) -> DataFrame:
    """First and last trade, trade count and active hours per symbol.

    Grouped by (symbol, hour) first, then by symbol: the distinct-hours count
    falls out of the second level without a distinct aggregate."""
    hourly = (usable_trades(fact)
              .groupBy("symbol", hour_bucket("trade_timestamp").alias("hour"))
              .agg(F.min("trade_timestamp").alias("first_trade"),
                   F.max("trade_timestamp").alias("last_trade"),
                   F.count(F.lit(1)).alias("n")))
    return (hourly.groupBy("symbol")
            .agg(F.min("first_trade").alias("first_trade"),
                 F.max("last_trade").alias("last_trade"),
                 F.sum("n").cast("bigint").alias("trade_count"),
                 F.count(F.lit(1)).alias("active_hours")))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    lag = ingest_lag_ms("ingested_at", "timestamp")
    return (raw.groupBy(F.to_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > LATE_MS).alias("late_rows"),
                 F.max(lag).alias("_max_lag"))
            .select("ingest_date", "rows", "late_rows",
                    F.floor(F.col("_max_lag") / F.lit(1000)).cast("bigint")
                    .alias("max_lag_seconds")))


def ingest_volume_by_minute(raw: DataFrame) -> DataFrame:
    lag = ingest_lag_ms("ingested_at", "timestamp")
    return (raw.groupBy(minute_bucket("ingested_at").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.countDistinct("symbol").alias("symbols"),
                 F.count_if(lag > LATE_MS).alias("late_rows")))


def unknown_symbol_report(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Traded symbols missing from the asset list, and whether trimming and
    upper-casing would match a listed symbol.

    Trades are reduced to one row per symbol before touching the asset list."""
    per_symbol = (raw.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("trades"),
                       F.min("timestamp").alias("_first"),
                       F.max("timestamp").alias("_last")))
    listed = sized_broadcast(assets.select("symbol").distinct())
    unknown = per_symbol.join(listed, "symbol", "left_anti")
    cleaned = listed.select(F.col("symbol").alias("_clean"), F.lit(True).alias("_hit"))
    return (unknown.withColumn("_clean", clean_symbol("symbol"))
            .join(cleaned, "_clean", "left")
            .select("symbol", "trades",
                    epoch_ms_to_timestamp("_first").alias("first_trade"),
                    epoch_ms_to_timestamp("_last").alias("last_trade"),
                    F.coalesce("_hit", F.lit(False)).alias("listed_after_cleanup")))


def analyst_coverage_gaps(raw: DataFrame, targets: DataFrame, recs: DataFrame,
                          assets: DataFrame) -> DataFrame:
    """Per traded symbol: listed, has a price target, has ratings, is a pair."""
    traded = raw.filter(F.col("price").isNotNull()).select("symbol").distinct()

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("symbol").distinct().withColumn(name, F.lit(True))

    out = (traded.join(sized_broadcast(flag(assets, "listed")), "symbol", "left")
           .join(flag(targets, "has_target"), "symbol", "left")
           .join(flag(recs, "has_rating"), "symbol", "left"))
    return out.select("symbol",
                      *[F.coalesce(c, F.lit(False)).alias(c)
                        for c in ("listed", "has_target", "has_rating")],
                      F.col("symbol").contains(":").alias("is_pair"))


def trade_price_quantiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 price per symbol (relative rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (raw.filter(F.col("price").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("prices"), q.alias("_q"))
            .select("symbol", "prices", F.col("_q")[0].alias("p50_price"),
                    F.col("_q")[1].alias("p90_price")))


def trade_id_distinct_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: exact rows and a HyperLogLog++ estimate of distinct ids."""
    return (raw.groupBy(F.to_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.approx_count_distinct("trade_id", rsd).cast("double")
                 .alias("distinct_trade_ids_est")))


# Reference SQL (DuckDB).
ASSET_KPI_TOTALS_SQL = """
SELECT symbol, sum(volume) AS total_volume, count(*)::BIGINT AS trade_count
FROM raw_trades WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY symbol"""

TOP_SYMBOLS_BY_TRADES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trade_count DESC, symbol ASC)::INTEGER AS rank,
         symbol, trade_count, total_volume
  FROM ({ASSET_KPI_TOTALS_SQL})) WHERE rank <= 10"""


def _bars_sql() -> str:
    from tickvault.operators.bars import MART_OHLCV_SQL
    return MART_OHLCV_SQL


CATEGORY_KPI_TOTALS_SQL = f"""
SELECT asset_category, sum(volume) AS total_volume, sum(trade_count)::BIGINT AS trade_count,
       count(DISTINCT symbol)::BIGINT AS symbols, count(*)::BIGINT AS bars
FROM ({_bars_sql()}) GROUP BY asset_category"""

CATEGORY_HOURLY_TOTALS_SQL = f"""
SELECT asset_category, window_start, sum(volume) AS volume,
       sum(trade_count)::BIGINT AS trade_count, count(DISTINCT symbol)::BIGINT AS active_symbols
FROM ({_bars_sql()}) GROUP BY asset_category, window_start"""

MOST_VOLATILE_HOURS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY relative_spread DESC, symbol ASC, window_start ASC)::INTEGER
           AS rank,
         symbol, window_start, relative_spread, price_spread, open, trade_count
  FROM ({_bars_sql()})) WHERE rank <= 20"""

SYMBOL_ACTIVITY_SPAN_SQL = """
SELECT symbol, epoch_ms(min(timestamp)) AS first_trade, epoch_ms(max(timestamp)) AS last_trade,
       count(*)::BIGINT AS trade_count,
       count(DISTINCT date_trunc('hour', epoch_ms(timestamp)))::BIGINT AS active_hours
FROM raw_trades WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY symbol"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_ms(ingested_at) - timestamp > 3600000)::BIGINT AS late_rows,
       floor(max(epoch_ms(ingested_at) - timestamp) / 1000)::BIGINT AS max_lag_seconds
FROM raw_trades GROUP BY 1"""

INGEST_VOLUME_BY_MINUTE_SQL = """
SELECT date_trunc('minute', ingested_at) AS minute_start, count(*)::BIGINT AS landed_rows,
       count(DISTINCT symbol)::BIGINT AS symbols,
       count(*) FILTER (WHERE epoch_ms(ingested_at) - timestamp > 3600000)::BIGINT AS late_rows
FROM raw_trades GROUP BY 1"""

UNKNOWN_SYMBOL_REPORT_SQL = """
SELECT t.symbol, count(*)::BIGINT AS trades, epoch_ms(min(t.timestamp)) AS first_trade,
       epoch_ms(max(t.timestamp)) AS last_trade,
       bool_or(upper(regexp_replace(t.symbol, '^\\s+|\\s+$', '', 'g'))
               IN (SELECT symbol FROM asset_list))
         AS listed_after_cleanup
FROM raw_trades t WHERE t.symbol NOT IN (SELECT symbol FROM asset_list)
GROUP BY t.symbol"""

ANALYST_COVERAGE_GAPS_SQL = """
SELECT s.symbol,
       s.symbol IN (SELECT symbol FROM asset_list) AS listed,
       s.symbol IN (SELECT symbol FROM raw_price_targets) AS has_target,
       s.symbol IN (SELECT symbol FROM raw_recommendations) AS has_rating,
       contains(s.symbol, ':') AS is_pair
FROM (SELECT DISTINCT symbol FROM raw_trades WHERE price IS NOT NULL) s"""

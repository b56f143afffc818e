"""Analyst price targets over time, and the trades that reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.operators.advisor import PRICE_TARGET_ORDER

TARGET_VALUES = ["target_high", "target_low", "target_mean", "target_median", "number_of_analyst", "last_updated"]


def price_target_history(targets: DataFrame) -> DataFrame:
    """Every target a symbol has had, with the time it came into force and was replaced.

    In force is the latest snapshot among those landed so far, so one that lands with an
    older date changes nothing.  Snapshots are first reduced to one row per symbol and
    landing second; the windows run over those."""
    order = Window.partitionBy("symbol").orderBy("valid_from")
    best = (targets.groupBy("symbol", F.col("ingested_at").alias("valid_from"))
            .agg(F.max(F.struct(*PRICE_TARGET_ORDER)).alias("best")).withColumn("best", F.max("best").over(order)))
    values = best.select("symbol", "valid_from", F.struct(*[f"best.{c}" for c in TARGET_VALUES]).alias("now"))
    before = F.lag("now").over(order)
    started = (values.withColumn("before", before).where(F.col("before").isNull() | (F.col("now") != F.col("before")))
               .withColumn("valid_to", F.lead("valid_from").over(order)))
    median, old = F.col("now.target_median"), F.col("before.target_median")
    return started.select("symbol", "valid_from", "valid_to", *[F.col(f"now.{c}").alias(c) for c in TARGET_VALUES],
                          F.when(old > 0, (median - old) / old * 100).alias("median_change_percent"))


def first_hits(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Each symbol's first trade at or above the median target in force when the trade landed.

    ``hit`` holds that trade's time in epoch milliseconds, id, landing time and price, and
    the target; hits compare in this order."""
    targets = history.where("target_median > 0").select("symbol", "valid_from", "valid_to", "target_median")
    in_force = (F.col("ingested_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to")))
    return (trades.where("price IS NOT NULL").join(targets, "symbol")
            .where(in_force & (F.col("price") >= F.col("target_median")))
            .groupBy("symbol").agg(F.min(F.struct("timestamp", "trade_id", "ingested_at", "price", "target_median")).alias("hit")))


# Reference SQL (DuckDB).
PRICE_TARGET_HISTORY_SQL = """
WITH landings AS (SELECT DISTINCT symbol, ingested_at AS t FROM raw_price_targets),
in_force AS (
  SELECT l.symbol, l.t, arg_max(
           struct_pack(target_high := target_high, target_low := target_low, target_mean := target_mean,
                       target_median := target_median, number_of_analyst := number_of_analyst, last_updated := last_updated),
           (last_updated, ingested_at, target_median, target_mean, target_high, target_low, number_of_analyst)) AS v
  FROM landings l JOIN raw_price_targets p ON p.symbol = l.symbol AND p.ingested_at <= l.t GROUP BY l.symbol, l.t),
changes AS (
  SELECT *, lag(v) OVER (PARTITION BY symbol ORDER BY t) AS before FROM in_force
  QUALIFY before IS NULL OR before <> v)
SELECT symbol, t AS valid_from, lead(t) OVER (PARTITION BY symbol ORDER BY t) AS valid_to, v.target_high, v.target_low,
       v.target_mean, v.target_median, v.number_of_analyst, v.last_updated,
       CASE WHEN before.target_median > 0
            THEN (v.target_median - before.target_median) / before.target_median * 100 END AS median_change_percent
FROM changes"""

TARGET_REACHED_SQL = """
WITH in_force AS (
  SELECT r.symbol, r.timestamp, r.trade_id, r.ingested_at, r.price,
         (SELECT arg_max(p.target_median, (last_updated, p.ingested_at, target_median, target_mean, target_high, target_low,
                                           number_of_analyst))
          FROM raw_price_targets p WHERE p.symbol = r.symbol AND p.ingested_at <= r.ingested_at) AS target_median
  FROM raw_trades r WHERE r.price IS NOT NULL)
SELECT symbol, arg_min(target_median, (timestamp, trade_id, ingested_at)) AS target_median,
       epoch_ms(min(timestamp)) AS reached_at, arg_min(price, (timestamp, trade_id, ingested_at)) AS reached_price
FROM in_force WHERE target_median > 0 AND price >= target_median GROUP BY symbol"""

"""Point-in-time advisor history: the advisor as each daily build saw it.

For every UTC day D in the landing range, only rows landed before D + 1 day
count.  Rather than rebuilding the advisor once per day, each input is first
reduced to one arg-max row per (symbol, landing day); a running maximum over
days per symbol then gives "latest as of D" for every day at once.  The
per-symbol windows hold one row per day, so a hot symbol costs no more than a
quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.operators.advisor import (ADVISOR_COLUMNS, PRICE_TARGET_ORDER, RATING_DEFAULTS, RECOMMENDATION_ORDER,
                                         TARGET_DEFAULTS, consensus_sql, derive_advice, upside_sql)

HISTORY_COLUMNS = ["as_of_date", "symbol", "current_price", "target_median",
                   "upside_potential_percent", "estimated_gain_3m_percent", "consensus_rating"]
ADVICE_FIELDS = [c for c in ADVISOR_COLUMNS if c not in ("symbol", "asset_name", "asset_category")]


def _daily_best(df: DataFrame, fields: list[str]) -> DataFrame:
    return (df.groupBy("symbol", F.to_date("ingested_at").alias("day"))
            .agg(F.max(F.struct(*fields)).alias("best")))


def _as_of(daily: DataFrame, last_day) -> DataFrame:
    """Every (day, symbol) from the symbol's first landing day to the last build
    day, with the running best row up to and including that day."""
    first = daily.groupBy("symbol").agg(F.min("day").alias("first_day"))
    grid = first.select("symbol", F.explode(
        F.when(F.col("first_day") <= last_day, F.sequence("first_day", last_day))).alias("as_of_date"))
    w = (Window.partitionBy("symbol").orderBy("as_of_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(daily.withColumnRenamed("day", "as_of_date"), ["symbol", "as_of_date"], "left")
            .withColumn("best", F.max("best").over(w)))


def daily_advisor(raw_trades: DataFrame, targets: DataFrame, recs: DataFrame) -> DataFrame:
    """The advisor's rows as each daily build would have held them, without asset names."""
    # The last build day (one date read once); the first is each symbol's own
    # first landing day, since a symbol has no advisor row before its first trade.
    last_day = raw_trades.agg(F.max(F.to_date("ingested_at"))).first()[0]
    last_day = F.lit(last_day).cast("date")

    def latest(df: DataFrame, order: list[str], values: list[str]) -> DataFrame:
        return _as_of(_daily_best(df, order), last_day).select("symbol", "as_of_date", *[F.col(f"best.{c}").alias(c) for c in values])

    price = latest(raw_trades.filter(F.col("price").isNotNull()), ["timestamp", "trade_id", "price"], ["price"])
    return derive_advice(
        price.withColumnRenamed("price", "current_price")
        .join(latest(targets, PRICE_TARGET_ORDER, list(TARGET_DEFAULTS)), ["symbol", "as_of_date"], "left")
        .join(latest(recs, RECOMMENDATION_ORDER, list(RATING_DEFAULTS)), ["symbol", "as_of_date"], "left")
        .fillna({**TARGET_DEFAULTS, **RATING_DEFAULTS})).select("as_of_date", "symbol", *ADVICE_FIELDS)


def daily_advisor_history(raw_trades: DataFrame, targets: DataFrame,
                          recs: DataFrame) -> DataFrame:
    """Price, target and advice of each traded symbol on each build day."""
    return daily_advisor(raw_trades, targets, recs).select(*HISTORY_COLUMNS)


def advisor_change_log(raw_trades: DataFrame, targets: DataFrame, recs: DataFrame) -> DataFrame:
    """Which fields of a symbol's advice differ from the build of the day before.

    A symbol that the earlier build did not have is new and lists no fields; the first
    build has nothing to compare with."""
    first_day = raw_trades.agg(F.min(F.to_date("ingested_at"))).first()[0]
    days = Window.partitionBy("symbol").orderBy("as_of_date")  # one row per day
    fields = F.struct(*ADVICE_FIELDS)
    compared = daily_advisor(raw_trades, targets, recs).select("as_of_date", "symbol", fields.alias("now"), F.lag(fields).over(days).alias("before"))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in ADVICE_FIELDS]
    is_new = F.col("before").isNull()
    return (compared.where(F.col("as_of_date") > F.lit(first_day).cast("date"))
            .select(F.col("as_of_date").alias("build_date"), "symbol", is_new.alias("is_new"),
                    F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed_fields"))
            .where(F.col("is_new") | (F.size("changed_fields") > 0)))


def advisor_backtest(history: DataFrame, days: int = 7) -> DataFrame:
    """Per consensus rating, the estimated gain beside what prices did in the ``days`` after.

    ``history`` has a row for each symbol and day without gaps, so the later price is that
    of the row ``days`` further on."""
    later = F.lead("current_price", days).over(Window.partitionBy("symbol").orderBy("as_of_date"))
    pairs = (history.withColumn("later", later).where("current_price > 0 AND later > 0 AND target_median > 0")
             .withColumn("realised", (F.col("later") - F.col("current_price")) / F.col("current_price") * 100))
    return pairs.groupBy("consensus_rating").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("symbol").alias("symbols"),
        F.avg("estimated_gain_3m_percent").alias("mean_estimated_gain_3m_percent"),
        F.avg("realised").alias("mean_realised_percent"), F.avg((F.col("realised") > 0).cast("double")).alias("risen_share"))


# Reference SQL (DuckDB): the advisor recomputed for each build day from the
# rows landed by the end of that day.
DAILY_ADVISOR_SQL = f"""
WITH days AS (
  SELECT unnest(generate_series(min(CAST(ingested_at AS DATE)),
                                max(CAST(ingested_at AS DATE)), INTERVAL 1 DAY))::DATE AS d
  FROM raw_trades),
last_trade AS (
  SELECT d, symbol, arg_max(price, struct_pack(t := timestamp, k := trade_id)) AS current_price
  FROM days JOIN raw_trades ON ingested_at < d + INTERVAL 1 DAY
  WHERE price IS NOT NULL GROUP BY d, symbol),
current_target AS (
  SELECT d, symbol, arg_max(p, (last_updated, ingested_at, target_median, target_mean, target_high, target_low,
                                number_of_analyst)) AS t
  FROM days JOIN raw_price_targets p ON ingested_at < d + INTERVAL 1 DAY GROUP BY d, symbol),
current_rating AS (
  SELECT d, symbol, arg_max(p, (period, ingested_at, strong_buy, buy, hold, sell, strong_sell)) AS r
  FROM days JOIN raw_recommendations p ON ingested_at < d + INTERVAL 1 DAY GROUP BY d, symbol),
inputs AS (
  SELECT d AS as_of_date, symbol, current_price,
         coalesce(t.target_median, 0.0) AS target_median, coalesce(t.target_mean, 0.0) AS target_mean,
         coalesce(t.target_high, 0.0) AS target_high, coalesce(t.target_low, 0.0) AS target_low,
         coalesce(t.number_of_analyst, 0) AS number_of_analyst, coalesce(r.strong_buy, 0) AS strong_buy,
         coalesce(r.buy, 0) AS buy, coalesce(r.hold, 0) AS hold, coalesce(r.sell, 0) AS sell,
         coalesce(r.strong_sell, 0) AS strong_sell
  FROM last_trade LEFT JOIN current_target USING (d, symbol) LEFT JOIN current_rating USING (d, symbol))
SELECT as_of_date, symbol, current_price, target_median, target_mean, target_high, target_low, number_of_analyst,
       {upside_sql()} AS upside_potential_percent, {upside_sql(share=" * 0.25")} AS estimated_gain_3m_percent,
       strong_buy, buy, hold, sell, strong_sell,
       strong_buy::BIGINT + buy + hold + sell + strong_sell AS total_analyst_ratings, {consensus_sql()} AS consensus_rating
FROM inputs"""

DAILY_ADVISOR_HISTORY_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ({DAILY_ADVISOR_SQL})"

ADVISOR_CHANGE_LOG_SQL = f"""
WITH builds AS ({DAILY_ADVISOR_SQL})
SELECT n.as_of_date AS build_date, n.symbol, o.symbol IS NULL AS is_new,
       CASE WHEN o.symbol IS NULL THEN []
            ELSE list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in ADVICE_FIELDS)}],
                             lambda x: x IS NOT NULL) END AS changed_fields
FROM builds n LEFT JOIN builds o ON o.symbol = n.symbol AND o.as_of_date = n.as_of_date - 1
WHERE n.as_of_date > (SELECT min(CAST(ingested_at AS DATE)) FROM raw_trades) AND (is_new OR len(changed_fields) > 0)"""

ADVISOR_BACKTEST_SQL = f"""
WITH builds AS ({DAILY_ADVISOR_SQL}),
pairs AS (
  SELECT a.*, (b.current_price - a.current_price) / a.current_price * 100 AS realised
  FROM builds a JOIN builds b ON b.symbol = a.symbol AND b.as_of_date = a.as_of_date + 7
  WHERE a.current_price > 0 AND b.current_price > 0 AND a.target_median > 0)
SELECT consensus_rating, count(*)::BIGINT AS pairs, count(DISTINCT symbol)::BIGINT AS symbols,
       avg(estimated_gain_3m_percent) AS mean_estimated_gain_3m_percent, avg(realised) AS mean_realised_percent,
       avg(CASE WHEN realised > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS risen_share
FROM pairs GROUP BY consensus_rating"""

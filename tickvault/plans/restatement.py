"""Keeping the hourly bar table right when trades land late.

A trade can land hours or days after it happened.  Nothing is dropped for lateness:
the days that hold a bar of newly landed trades are aggregated again and replace their
partitions of the published bar table.  All other days keep their files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.timefn import HOUR_MS, epoch_ms_to_timestamp, hour_bucket
from tickvault.operators import bars, models
from tickvault.operators.joins import attach_assets, sized_broadcast
from tickvault.plans import storage
from tickvault.session import shared_dir

BAR_KEYS = ["symbol", "window_start"]
DAY_MS = 24 * HOUR_MS


def _since_ms(since: str) -> int:
    """A UTC ``YYYY-MM-DD HH:MM:SS`` as epoch milliseconds, for filters on the
    raw time column (they reach the Parquet scan; filters on derived columns
    do not)."""
    return int(dt.datetime.strptime(since, "%Y-%m-%d %H:%M:%S")
               .replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _fact(raw_trades: DataFrame) -> DataFrame:
    return models.fct_trades(models.stg_trades(raw_trades))


def publish_bars(spark: SparkSession, hourly: DataFrame, bar_table: str, check=None) -> str:
    """Publish the whole bar table, a partition for each date."""
    return storage.publish_table(spark, hourly.withColumn(bars.BAR_DATE, F.to_date("window_start")), bar_table,
                                 bars.MART_OHLCV_SORT, check, bars.BAR_DATE)


def read_bars(spark: SparkSession, bar_table: str) -> DataFrame:
    """The published hourly bars, without the column that partitions them."""
    return storage.read_published(spark, bar_table, schemas.MART_OHLCV).select(*schemas.MART_OHLCV.names)


def touched_bars(new: DataFrame) -> DataFrame:
    """Symbol and hour of each bar that the fact rows ``new`` change, worked out once."""
    shared_dir(new.sparkSession)
    return (models.usable_trades(new).select("symbol", hour_bucket("trade_timestamp").alias("window_start"))
            .distinct().checkpoint())


def of_bars(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose bar is among ``keys``; a missing hour equals another."""
    wanted = sized_broadcast(keys.select(F.col("symbol").alias("_symbol"), F.col("window_start").alias("_window_start")))
    return rows.join(wanted, F.col("symbol").eqNullSafe(F.col("_symbol"))
                     & F.col("window_start").eqNullSafe(F.col("_window_start")), "left_semi")


def days_of(hourly: DataFrame) -> set[int | None]:
    """The dates that hold one of the bars, as days since 1970; None for bars without an hour."""
    return {r[0] for r in hourly.select(F.unix_date(F.to_date("window_start"))).distinct().collect()}


def on_days(days: set[int | None], time: str = "trade_timestamp", from_ms=F.timestamp_millis, hour: Column | None = None) -> Column:
    """True for trades on one of the days.

    ``from_ms`` turns epoch milliseconds into the type of the column ``time``, and ``hour`` is
    null where that holds no usable time.  The bounds are literals, one pair for each run of
    days, so the scan skips other files."""
    known = sorted(days - {None})
    starts, ends = ([d for d in known if d + step not in days] for step in (-1, 1))
    runs = [(F.col(time) >= from_ms(F.lit(a * DAY_MS))) & (F.col(time) < from_ms(F.lit((b + 1) * DAY_MS)))
            for a, b in zip(starts, ends)]
    if None in days:
        runs.append((F.col(time) if hour is None else hour).isNull())
    return reduce(or_, runs, F.lit(False))


def _raw_on_days(raw_trades: DataFrame, days: set[int | None]) -> DataFrame:
    return raw_trades.filter(on_days(days, "timestamp", F.lit, epoch_ms_to_timestamp("timestamp")))


def replace_days(spark: SparkSession, hourly: DataFrame, bar_table: str, check=None) -> str:
    """Replace the dates that ``hourly`` has bars of; it holds all bars of those dates."""
    return storage.replace_partitions(spark, hourly.withColumn(bars.BAR_DATE, F.to_date("window_start")), bar_table,
                                      bars.BAR_DATE, bars.MART_OHLCV_SORT, check)


def restate_late_bars(spark: SparkSession, raw_trades: DataFrame, assets: DataFrame,
                      bar_table: str, since: str, work_dir: str) -> DataFrame:
    """Bars of hours before ``since`` that trades landed from ``since`` change.

    The hour that holds ``since`` counts as one of them.  The late trades name the bars,
    and only the dates of those are scanned again and replaced in the published
    ``bar_table``.  Returns the restated bars with their old and new trade counts."""
    end = -(-_since_ms(since) // HOUR_MS) * HOUR_MS
    late = raw_trades.filter((F.col("ingested_at") >= F.to_timestamp(F.lit(since))) & (F.col("timestamp") < F.lit(end)))
    touched = touched_bars(_fact(late)).where("window_start IS NOT NULL")
    days = days_of(touched)
    rebuilt = bars.mart_ohlcv(_fact(_raw_on_days(raw_trades, days)), assets)
    old = of_bars(read_bars(spark, bar_table), touched).select(*BAR_KEYS, F.col("trade_count").alias("old_trade_count"))
    # Written before the table changes, since the old counts come from it.
    (of_bars(rebuilt, touched).join(old, BAR_KEYS, "left")
     .select(*BAR_KEYS, F.coalesce("old_trade_count", F.lit(0)).cast("long").alias("old_trade_count"),
             F.col("trade_count").alias("new_trade_count"), F.col("open").alias("new_open"),
             F.col("close").alias("new_close"), F.col("volume").alias("new_volume"))
     .write.parquet(f"{work_dir}/restated"))
    if days:
        replace_days(spark, rebuilt, bar_table)
    return spark.read.parquet(f"{work_dir}/restated")


def refresh_touched_bars(spark: SparkSession, raw_trades: DataFrame, assets: DataFrame,
                         bar_table: str, since: str) -> DataFrame:
    """Bring the published ``bar_table`` up to date with the trades landed from ``since``.

    The touched bars come from the new trades alone (a pushed ``ingested_at`` filter), and
    only their dates are scanned again.  Returns the touched bars as published."""
    touched = touched_bars(_fact(raw_trades.filter(F.col("ingested_at") >= F.to_timestamp(F.lit(since)))))
    if days := days_of(touched):
        replace_days(spark, bars.mart_ohlcv(_fact(_raw_on_days(raw_trades, days)), assets), bar_table)
    return of_bars(read_bars(spark, bar_table), touched)


def days_with_other_names(published: DataFrame, assets: DataFrame) -> set[int | None]:
    """The dates with bars of assets whose name or category has changed since they were published."""
    names = ["symbol", "asset_name", "asset_category"]
    shown = published.select(*names).distinct()
    changed = shown.exceptAll(attach_assets(shown.select("symbol"), assets).select(*names)).select("symbol")
    if changed.isEmpty():
        return set()
    return days_of(published.join(sized_broadcast(changed), "symbol", "left_semi"))


def update_bars(spark: SparkSession, bar_table: str, fact: DataFrame, new: DataFrame, assets: DataFrame, check=None) -> str:
    """Bring the published bars up to date once the trades ``new`` are part of ``fact``.

    The table then equals a full build, asset names included, but only the dates that
    differ are aggregated and written.  With none, no file changes."""
    days = days_of(touched_bars(new)) | days_with_other_names(read_bars(spark, bar_table), assets)
    if days:
        return replace_days(spark, bars.mart_ohlcv(fact.filter(on_days(days)), assets), bar_table, check)
    if check is not None:
        check(read_bars(spark, bar_table))
    return storage.current_version(spark, bar_table)

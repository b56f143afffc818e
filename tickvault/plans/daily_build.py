"""The daily build of fact and bars, which handles only what landed since the last one.

Newly landed trades join the fact, one load for each landing day.  The bars that they
touch are brought up to date in the published table, whose other dates keep their files.
A build after missed days makes up for all of them in one pass, and still reports each
day on its own.  With nothing new, no table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault import schemas
from tickvault.functions.timefn import hour_bucket
from tickvault.operators import models
from tickvault.plans import incremental, restatement, storage, warehouse

REPORT = "build_date date, trades_loaded bigint, bars_added bigint, bars_changed bigint, oldest_bar timestamp, bars_total bigint"


def load_by_day(spark: SparkSession, stg: DataFrame, fact_path: str) -> None:
    """Append the trades landed since the fact's last load, also those of its last second, by landing day."""
    if storage.path_exists(spark, fact_path):
        new = incremental.high_watermark_filter(stg, storage.read_appendable(spark, fact_path, schemas.FCT_TRADES), safe=True)
    else:
        new = models.fct_trades(stg).where("ingested_at IS NOT NULL")
    if not new.isEmpty():
        storage.append_loads(new, fact_path, F.concat(F.lit("day-"), F.to_date("ingested_at").cast("string")))


def changes_by_day(new: DataFrame, published: DataFrame | None, last_day) -> DataFrame:
    """What the trades ``new`` do to the ``published`` bars, for each landing day after ``last_day``.

    A bar is added on the day of its first trade and changed on every other day that
    brings one.  Days between two landings have a row too."""
    day = F.to_date("ingested_at").alias("build_date")
    loaded = new.groupBy(day).agg(F.count(F.lit(1)).alias("trades_loaded"))
    touched = (models.usable_trades(new).select("symbol", hour_bucket("trade_timestamp").alias("window_start"), day)
               .distinct().withColumn("first", F.min("build_date").over(Window.partitionBy("symbol", "window_start"))))
    total = 0
    added = F.col("build_date") == F.col("first")
    if published is not None:
        total = published.count()
        known = published.select(F.col("symbol").alias("_symbol"), F.col("window_start").alias("_start"), F.lit(True).alias("known"))
        touched = touched.join(known, F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("window_start").eqNullSafe(F.col("_start")), "left")
        added = added & F.col("known").isNull()
    changes = touched.groupBy("build_date").agg(F.count_if(added).alias("bars_added"), F.count_if(~added).alias("bars_changed"),
                                                F.min("window_start").alias("oldest_bar"))
    first = F.least(F.min("build_date"), F.date_add(F.lit(last_day).cast("date"), 1))
    days = loaded.agg(F.sequence(first, F.max("build_date")).alias("days")).select(F.explode("days").alias("build_date"))
    so_far = Window.orderBy("build_date")  # one row per day
    counts = ["trades_loaded", "bars_added", "bars_changed"]
    return (days.join(loaded, "build_date", "left").join(changes, "build_date", "left").fillna(0, counts)
            .withColumn("bars_total", F.sum("bars_added").over(so_far) + F.lit(total))
            .select("build_date", *counts, "oldest_bar", "bars_total"))


def daily_build(spark: SparkSession, raw_trades: DataFrame, assets: DataFrame, out_root: str) -> DataFrame:
    """Load what has landed since the last build and bring ``out_root``'s fact and bars up to date.

    Returns a row for each landing day handled: trades loaded, bars added and changed, the
    oldest of those, and the size of the bar table after it.  The rows are also added to
    the table ``daily_builds``.  One build runs at a time."""
    fact_path, bar_table, log = (f"{out_root}/{name}" for name in ("fct_trades", "mart_ohlcv", "daily_builds"))
    load_by_day(spark, models.stg_trades(raw_trades), fact_path)
    none = spark.createDataFrame([], REPORT)
    if not storage.path_exists(spark, fact_path):
        return none
    # Loads that a stopped build has not brought into the bars count as new, too.
    built = storage.published_stamp(spark, bar_table)
    new = storage.read_appendable(spark, fact_path, schemas.FCT_TRADES, since=built or "")
    if new.isEmpty():
        warehouse.refresh_bars(spark, bar_table, fact_path, assets)  # asset names may have changed
        return none
    published = restatement.read_bars(spark, bar_table) if built else None
    last_day = (storage.read_appendable(spark, log, none.schema).agg(F.max("build_date")).first()[0]
                if storage.path_exists(spark, log) else None)
    report = storage.append_load(changes_by_day(new, published, last_day), log, "build")
    warehouse.refresh_bars(spark, bar_table, fact_path, assets)
    return spark.read.schema(none.schema).parquet(report)


# Reference SQL (DuckDB): each day's build from the landings alone.
INCREMENTAL_DAILY_BUILD_SQL = f"""
WITH days AS (
  SELECT unnest(generate_series(min(CAST(ingested_at AS DATE)), max(CAST(ingested_at AS DATE)), INTERVAL 1 DAY))::DATE AS d
  FROM raw_trades),
touched AS (
  SELECT DISTINCT CAST(ingested_at AS DATE) AS d, symbol, date_trunc('hour', trade_timestamp) AS bar
  FROM ({models.USABLE_TRADES_SQL})),
first_landing AS (SELECT symbol, bar, min(d) AS first FROM touched GROUP BY ALL),
changes AS (
  SELECT d, count(*) FILTER (WHERE d = first) AS added, count(*) FILTER (WHERE d > first) AS changed, min(bar) AS oldest
  FROM touched JOIN first_landing USING (symbol, bar) GROUP BY d)
SELECT d AS build_date, (SELECT count(*) FROM raw_trades WHERE CAST(ingested_at AS DATE) = d)::BIGINT AS trades_loaded,
       coalesce(added, 0)::BIGINT AS bars_added, coalesce(changed, 0)::BIGINT AS bars_changed, oldest AS oldest_bar,
       (SELECT count(*) FROM first_landing WHERE first <= d)::BIGINT AS bars_total
FROM days LEFT JOIN changes USING (d)"""

"""Incremental loads of the trade fact.

The fact grows by appends.  A load selects the staged trades that landed
after the fact's high-water mark (its largest ``ingested_at``; the epoch when
the fact is empty) and appends them.  The mark is a single scalar read once,
so the selection reaches the Parquet scan as a pushed-down filter.

Two modes:

- ``strict``: ``ingested_at > mark``.  Trades landing later in the mark's own
  second are never loaded.
- ``safe``: also loads rows landed in the mark's second whose ``trade_key`` is
  not yet in the fact (an anti join against that one second of the fact).

A late trade (old trade time, new landing time) is loaded like any other, and
the next bar rebuild restates its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault import schemas
from tickvault.functions.timefn import epoch_timestamp
from tickvault.operators.models import fct_trades
from tickvault.plans import storage


def max_ingested_at(df: DataFrame) -> DataFrame:
    """One row: the latest landing second, or the epoch for an empty table."""
    return df.agg(F.coalesce(F.max("ingested_at"), epoch_timestamp()).alias("high_water_mark"))


def high_water_mark(fact: DataFrame) -> int:
    """The fact's high-water mark in epoch microseconds (0 when empty).

    Kept as an integer so it never passes through a local-time conversion."""
    return int(max_ingested_at(fact).select(F.unix_micros("high_water_mark")).first()[0])


def micros(us: int):
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(us))


def high_watermark_filter(stg: DataFrame, fact: DataFrame, safe: bool = False,
               mark: int | None = None) -> DataFrame:
    """Staged trades, in fact form, that a load appends to ``fact``."""
    mark = high_water_mark(fact) if mark is None else mark
    staged = fct_trades(stg)
    after = staged.filter(F.col("ingested_at") > micros(mark))
    if not safe:
        return after
    at_mark = staged.filter(F.col("ingested_at") == micros(mark))
    loaded = fact.filter(F.col("ingested_at") == micros(mark)).select("trade_key").distinct()
    return after.unionByName(at_mark.join(loaded, "trade_key", "left_anti"))


def load_incremental(spark: SparkSession, stg: DataFrame, fact_path: str, load_id: str,
                     safe: bool = False, full_refresh: bool = False) -> DataFrame:
    """Append new staged trades to the fact at ``fact_path`` and return them.

    With no fact table everything staged is loaded; ``full_refresh`` does the same
    in place of all earlier loads.  A rerun with nothing new appends an empty load."""
    if full_refresh:
        mode_path = storage.replace_loads(fct_trades(stg), fact_path, load_id)
    elif not storage.path_exists(spark, fact_path):
        mode_path = storage.append_load(fct_trades(stg), fact_path, load_id)
    else:
        fact = storage.read_appendable(spark, fact_path, schemas.FCT_TRADES)
        new = high_watermark_filter(stg, fact, safe)
        mode_path = storage.append_load(new, fact_path, load_id)
    return spark.read.schema(schemas.FCT_TRADES).parquet(mode_path)


def replay_daily_loads(spark: SparkSession, stg: DataFrame, fact_path: str) -> DataFrame:
    """One strict incremental load per UTC landing day, starting from an empty fact;
    rows appended and fact size per day.

    A daily load finds everything landed before its day already loaded and appends
    just the trades landed on it, so one pass writes all days, each as its own load."""
    storage.create_table_if_absent(spark, fact_path, schemas.FCT_TRADES)
    landed = fct_trades(stg).filter(F.col("ingested_at").isNotNull())
    day = F.to_date("ingested_at")
    loads = storage.append_loads(landed, fact_path, F.concat(F.lit("day-"), day.cast("string")))
    per_day = loads.groupBy(day.alias("load_date")).agg(F.count(F.lit(1)).alias("appended"))
    days = per_day.agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("days"))
    so_far = Window.orderBy("load_date")  # one row per day
    return (days.select(F.explode("days").alias("load_date")).join(per_day, "load_date", "left")
            .select("load_date", F.coalesce("appended", F.lit(0)).alias("rows_appended"))
            .withColumn("fact_rows", F.sum("rows_appended").over(so_far)))


# Reference SQL (DuckDB).
MAX_INGESTED_AT_SQL = """
SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01 00:00:00') AS high_water_mark
FROM raw_trades"""


STAGED_DAILY_LOADS_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(CAST(ingested_at AS DATE)),
                                max(CAST(ingested_at AS DATE)), INTERVAL 1 DAY))::DATE AS load_date
  FROM raw_trades),
per_day AS (SELECT CAST(ingested_at AS DATE) AS load_date, count(*) AS n FROM raw_trades
            GROUP BY 1)
SELECT d.load_date, coalesce(p.n, 0)::BIGINT AS rows_appended,
       sum(coalesce(p.n, 0)) OVER (ORDER BY d.load_date)::BIGINT AS fact_rows
FROM days d LEFT JOIN per_day p USING (load_date)"""

"""Streaming marts over the raw trade table read as a stream.

Most marts are streaming aggregations in update mode with **no watermark**: a
trade landing days after its hour still updates that hour's bar, because the
state (one row per bar, symbol or trade id, kept in the RocksDB state store)
is never expired.  Each micro-batch's changed rows are upserted into the
mart's keyed change log (``plans.storage.write_changes``) under the batch id,
so a replayed batch rewrites the same folder and restarts never double count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickvault import schemas
from tickvault.functions.timefn import epoch_ms_to_timestamp, hour_bucket
from tickvault.operators import bars, dedup, models
from tickvault.operators.targets import first_hits, price_target_history
from tickvault.plans import storage
from tickvault.streaming.ingest import DEFAULT_MAX_FILES, DEFAULT_TRIGGER, _start
from tickvault.streaming.sources import landed_stream

BAR_KEYS = ["symbol", "window_start"]
COMPACT_EVERY = 100  # fold a change log into a new base every this many batches


_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store unless another store was chosen: the marts
    keep one state row per bar, symbol or trade id without expiry, more than
    the default in-memory store should hold.  A restarted query keeps the store
    recorded in its checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key) in (None, "", _IN_MEMORY):
        spark.conf.set(key, _ROCKSDB)


def _trades(spark: SparkSession, trades_path: str, max_files: int) -> DataFrame:
    _ensure_state_store(spark)
    return landed_stream(spark, trades_path, schemas.RAW_TRADES, max_files)


def _upsert_into(root: str, checkpoint: str, finish=None, keys: list[str] | None = None,
                 schema: T.StructType | None = None, compact_every: int | None = COMPACT_EVERY):
    def write(df: DataFrame, batch_id: int) -> None:
        stream = storage.stream_name(df.sparkSession, checkpoint)
        batch = storage.first_batch(df.sparkSession, root, stream) + batch_id
        storage.write_changes(finish(df, batch) if finish else df, root, batch)
        if compact_every and keys and batch_id > 0 and batch_id % compact_every == 0:
            storage.compact_changes(df.sparkSession, root, keys, schema)
    return write


def start_bars_stream(spark: SparkSession, trades_path: str, root: str,
                      checkpoint: str, available_now: bool = False,
                      processing_time: str = DEFAULT_TRIGGER,
                      max_files_per_trigger: int = DEFAULT_MAX_FILES,
                      compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep hourly bars current; changed bars are upserted by (symbol, window_start).

    They are stored without asset names, which ``read_bars`` adds."""
    fact = models.fct_trades(models.stg_trades(_trades(spark, trades_path, max_files_per_trigger)))
    changed = (models.usable_trades(fact)
               .groupBy("symbol", hour_bucket("trade_timestamp").alias("window_start"))
               .agg(*bars.bar_aggregates()))
    write = _upsert_into(root, checkpoint, keys=BAR_KEYS, schema=_ddl(BAR_SCHEMA), compact_every=compact_every)
    return _start_update(changed, write, checkpoint, available_now, processing_time)


def _start_update(df: DataFrame, write, checkpoint: str, available_now: bool,
                  processing_time: str) -> StreamingQuery:
    return _start(df, write, checkpoint, available_now, processing_time, None,
                  output_mode="update")


def read_bars(spark: SparkSession, root: str, assets: DataFrame) -> DataFrame:
    """The current bars with the names that the asset list has now."""
    return bars.finish_hourly(storage.read_latest(spark, root, BAR_KEYS, _ddl(BAR_SCHEMA)), assets)


BAR_SCHEMA = ("symbol string, window_start timestamp, open double, high double, low double, close double, volume double, "
              "trade_count bigint, avg_price double")
LATEST_PRICE_SCHEMA = "symbol string, current_price double, last_trade_timestamp timestamp"
KPI_SCHEMA = "symbol string, total_volume double, trade_count bigint"


def _ddl(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def read_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_latest(spark, root, ["symbol"], _ddl(LATEST_PRICE_SCHEMA))


def read_asset_kpis(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_latest(spark, root, ["symbol"], _ddl(KPI_SCHEMA))


def start_latest_price_stream(spark: SparkSession, trades_path: str, root: str, checkpoint: str,
                              available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                              max_files_per_trigger: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Each symbol's latest trade by (time, id); an older late trade never wins."""
    trades = _trades(spark, trades_path, max_files_per_trigger).filter(F.col("price").isNotNull())
    best = F.max(F.struct(F.col("timestamp").alias("t"), F.col("trade_id").alias("k"),
                          F.col("price").alias("p"))).alias("_best")
    changed = trades.groupBy("symbol").agg(best).select(
        "symbol", F.col("_best.p").alias("current_price"),
        epoch_ms_to_timestamp(F.col("_best.t")).alias("last_trade_timestamp"))
    write = _upsert_into(root, checkpoint, keys=["symbol"], schema=_ddl(LATEST_PRICE_SCHEMA))
    return _start_update(changed, write, checkpoint, available_now, processing_time)


ALERT_SCHEMA = ("symbol string, hit struct<timestamp: bigint, trade_id: string, ingested_at: timestamp, price: double, "
                "target_median: double>")


def start_target_alerts(spark: SparkSession, trades_path: str, targets: Callable[[], DataFrame], root: str, checkpoint: str,
                        available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                        max_files_per_trigger: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Keep one alert per symbol: its first trade that reached the analysts' median target then known.

    ``targets`` reads the price targets anew for each batch, so that those which land
    while the stream runs count.  The alert table is all the state there is: an earlier hit
    replaces a symbol's alert, whenever it lands, and a replayed batch changes nothing."""
    trades = landed_stream(spark, trades_path, schemas.RAW_TRADES, max_files_per_trigger)

    def earlier_hits(df: DataFrame, batch: int) -> DataFrame:
        known = storage.read_latest(spark, root, ["symbol"], _ddl(ALERT_SCHEMA), before=batch).withColumnRenamed("hit", "known")
        hits = first_hits(df, price_target_history(targets())).join(known, "symbol", "left")
        return hits.where(F.col("known").isNull() | (F.col("hit") < F.col("known"))).drop("known")

    write = _upsert_into(root, checkpoint, earlier_hits, ["symbol"], _ddl(ALERT_SCHEMA))
    return _start(trades, write, checkpoint, available_now, processing_time, None)


def read_target_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, target, and time and price of the trade that first reached it."""
    alerts = storage.read_latest(spark, root, ["symbol"], _ddl(ALERT_SCHEMA))
    return alerts.select("symbol", "hit.target_median", epoch_ms_to_timestamp(F.col("hit.timestamp")).alias("reached_at"),
                         F.col("hit.price").alias("reached_price"))


def start_asset_kpi_stream(spark: SparkSession, trades_path: str, root: str, checkpoint: str,
                           available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                           max_files_per_trigger: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Running total volume and trade count per symbol (replays counted)."""
    trades = models.usable_trades(_trades(spark, trades_path, max_files_per_trigger))
    changed = trades.groupBy("symbol").agg(F.sum("volume").alias("total_volume"),
                                           F.count(F.lit(1)).alias("trade_count"))
    write = _upsert_into(root, checkpoint, keys=["symbol"], schema=_ddl(KPI_SCHEMA))
    return _start_update(changed, write, checkpoint, available_now, processing_time)


def start_dedup_stream(spark: SparkSession, trades_path: str, table: str, checkpoint: str,
                       available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                       max_files_per_trigger: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Pass each trade id once: its copy with the smallest landing time.

    The state holds the ids passed so far and nothing else of the trades.  As it would let any
    copy of a new id through, it only tells which ids are new: each batch brings those beside its
    trades, and an aggregate over the batch picks their first landings.  ``first_copies`` thins
    out the ids before the shuffle, so that one replayed very often doesn't fill one task."""
    trades = _trades(spark, trades_path, max_files_per_trigger)
    landed = trades.select("trade_id", "ingested_at")
    new_ids = landed.mapInArrow(dedup.first_copies, landed.schema).select("trade_id").dropDuplicates(["trade_id"])
    both = (trades.withColumn("is_new", F.lit(False))
            .unionByName(new_ids.withColumn("is_new", F.lit(True)), allowMissingColumns=True))

    def write(df: DataFrame, batch_id: int) -> None:
        storage.append_batch(dedup.first_landing_of_new(df), table, storage.stream_name(spark, checkpoint), batch_id)

    storage.create_table_if_absent(spark, table, schemas.RAW_TRADES)
    return _start(both, write, checkpoint, available_now, processing_time, None)

"""Repairing the raw trade table: rows that stop a build, and trades lost on their way in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.timefn import stamp_ingested_at
from tickvault.operators import bars
from tickvault.operators.dedup import TRADE_VALUE_COLUMNS, first_landing
from tickvault.operators.ingest import default_trade_id
from tickvault.operators.joins import sized_broadcast
from tickvault.plans import storage
from tickvault.session import run_dir, shared_dir

#: Epoch milliseconds of the years 1 to 9999, the times that the warehouse can show.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

CLUSTERED_BY = ["symbol", "timestamp"]

#: Most hashes of repeated ids that are broadcast; at 8 bytes each they take far less room than rows of a dimension.
REPEATED_IDS_LIMIT = 3_000_000


def why_unusable() -> Column:
    """Why a raw trade cannot enter the marts, or null."""
    no_time = ~F.coalesce(F.col("timestamp").between(FIRST_MS, LAST_MS), F.lit(False))
    return (F.when(F.col("price").isNull(), "no price").when(F.col("volume").isNull(), "no volume")
            .when(no_time, "no usable time"))


def repeated_ids(raw_trades: DataFrame) -> DataFrame:
    """Hashes of the trade ids that several usable rows hold, worked out once.

    Only hashes are shuffled, not trades.  Two ids may share one, so a hash marks rows to look at
    and proves no replay."""
    shared_dir(raw_trades.sparkSession)
    return (raw_trades.where(why_unusable().isNull()).groupBy(F.xxhash64("trade_id").alias("_id")).count()
            .where("count > 1").select("_id").checkpoint())


def _by_repetition(raw_trades: DataFrame, repeated: DataFrame, how: str) -> DataFrame:
    """The usable trades whose id is among the ``repeated`` ones (``left_semi``) or not (``left_anti``)."""
    usable = raw_trades.where(why_unusable().isNull())
    return usable.join(sized_broadcast(repeated, REPEATED_IDS_LIMIT), F.xxhash64("trade_id") == F.col("_id"), how)


def kept_trades(raw_trades: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The usable trades, with the first landing of each trade id.

    Only trades with ``repeated_ids`` are compared; all others pass without a shuffle."""
    repeated = repeated_ids(raw_trades) if repeated is None else repeated
    first = first_landing(_by_repetition(raw_trades, repeated, "left_semi"))
    columns = schemas.RAW_TRADES.names
    return _by_repetition(raw_trades, repeated, "left_anti").select(*columns).unionByName(first.select(*columns))


def rejected_trades(raw_trades: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """All rows that ``kept_trades`` leaves out, each as often as it does, with the reason."""
    repeated = repeated_ids(raw_trades) if repeated is None else repeated
    copies = _by_repetition(raw_trades, repeated, "left_semi").select(*schemas.RAW_TRADES.names)
    replays = copies.exceptAll(first_landing(copies).select(*schemas.RAW_TRADES.names)).withColumn("reason", F.lit("replayed"))
    return raw_trades.withColumn("reason", why_unusable()).where("reason IS NOT NULL").unionByName(replays)


def _quarantine(spark: SparkSession, raw_trades: DataFrame, repeated: DataFrame, quarantine: str) -> bool:
    """Add the rejected rows to the table ``quarantine``; False if there are none."""
    work = f"{run_dir(spark, 'rejected_trades')}/rows"
    rejected = rejected_trades(raw_trades, repeated)
    rejected.write.parquet(work)
    rejected = spark.read.schema(rejected.schema).parquet(work)
    if rejected.isEmpty():
        return False
    storage.append_load(rejected, quarantine, "repair")
    return True


def set_aside(spark: SparkSession, raw_table: str, quarantine: str) -> None:
    """Move the rows that stop a build from the raw trade table to the table ``quarantine``.

    With none, no table changes.  If a run stops half-way, the next one may quarantine the
    same rows again, but none is lost."""
    raw_trades = storage.read_raw(spark, raw_table, schemas.RAW_TRADES)
    repeated = repeated_ids(raw_trades)
    if _quarantine(spark, raw_trades, repeated, quarantine):
        storage.rewrite_raw(spark, raw_table, schemas.RAW_TRADES, CLUSTERED_BY, lambda rows: kept_trades(rows, repeated))


def load_usable(spark: SparkSession, landed: DataFrame, raw_table: str, quarantine: str) -> None:
    """Load landed trades into a new raw trade table, and those that would stop a build into ``quarantine``."""
    repeated = repeated_ids(landed)
    _quarantine(spark, landed, repeated, quarantine)
    storage.append_load(storage.clustered(kept_trades(landed, repeated), CLUSTERED_BY), raw_table, "load")


def missing_trades(accepted: DataFrame, raw_trades: DataFrame) -> DataFrame:
    """The ``accepted`` trades of all frames that the raw table lacks, without ids.

    The frames carry no ids, so trades are alike by their values: of each kind, as many are
    missing as the frames hold more than the table has distinct ids."""
    landed = raw_trades.select("trade_id", *TRADE_VALUE_COLUMNS).distinct()  # a repeated write counts once
    return accepted.select(*TRADE_VALUE_COLUMNS).exceptAll(landed.select(*TRADE_VALUE_COLUMNS))


def recover_trades(spark: SparkSession, accepted: DataFrame, raw_table: str) -> DataFrame:
    """Append to the raw trade table what ``accepted``, the trades of all landed frames, holds more; returns those rows."""
    missing = missing_trades(accepted, storage.read_raw(spark, raw_table, schemas.RAW_TRADES))
    rows = missing.withColumns({"trade_id": default_trade_id(), "ingested_at": stamp_ingested_at()})
    written = storage.append_load(rows.select(*schemas.RAW_TRADES.names), raw_table, "recovered")
    return spark.read.schema(schemas.RAW_TRADES).parquet(written)


# Reference SQL (DuckDB): the raw trades that a repaired table keeps.
KEPT_TRADES_SQL = f"""
SELECT * FROM raw_trades
WHERE price IS NOT NULL AND volume IS NOT NULL AND timestamp BETWEEN {FIRST_MS} AND {LAST_MS}
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) = 1"""

# The bars built from them.
REPAIRED_BARS_SQL = f"WITH raw_trades AS ({KEPT_TRADES_SQL}) {bars.MART_OHLCV_SQL}"

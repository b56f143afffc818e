"""Removing replayed inserts and re-appended snapshots.

A replayed trade insert repeats a ``trade_id``; the first landing (smallest
``ingested_at``) is kept.  Rows with different ids are never merged even if
every other value matches: identical ticks are separate trades.  Snapshot
tables are collapsed to one row per distinct snapshot with copy counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_VALUE_COLUMNS = ["symbol", "price", "volume", "timestamp", "conditions"]
HELD_ROWS = 1 << 17


def _first_copy() -> Column:
    return F.struct("ingested_at", *TRADE_VALUE_COLUMNS)


def _as_trades(first: DataFrame) -> DataFrame:
    return first.select("trade_id", *[F.col(f"_f.{c}").alias(c) for c in TRADE_VALUE_COLUMNS],
                        F.col("_f.ingested_at").alias("ingested_at"))


def first_landing(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``: the copy with the smallest ``ingested_at``.

    Copies that share id and landing second are whole-row duplicates, so the
    struct minimum (landing time first) picks one deterministically."""
    return _as_trades(trades.groupBy("trade_id").agg(F.min(_first_copy()).alias("_f")))


def first_landing_of_new(rows: DataFrame) -> DataFrame:
    """The same for the ids that ``rows`` marks as new, each by a row with ``is_new`` and nothing but the id."""
    first = F.min(F.when(~F.col("is_new"), _first_copy())).alias("_f")
    return _as_trades(rows.groupBy("trade_id").agg(first, F.max("is_new").alias("is_new")).where("is_new"))


def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same choice among neighbouring rows of one task, for streams, where an aggregate needs
    state.  An id that comes very often leaves few copies.  Holds some ``HELD_ROWS`` rows at most:
    where that many have mostly different ids, their first copies are passed on."""
    def first(rows: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        order = pc.sort_indices(table, [("trade_id", "ascending"), ("ingested_at", "ascending")], null_placement="at_start")
        ids = table["trade_id"].combine_chunks().take(order)
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False)
        both_null = pc.and_(pc.is_null(ids[1:]), pc.is_null(ids[:-1]))
        new = pa.concat_arrays([pa.array([True]), pc.invert(pc.or_(same, both_null))])
        return table.take(order.filter(new))

    rows, size = [], 0
    for batch in batches:
        if batch.num_rows:
            rows.append(batch)
            size += batch.num_rows
        if size > HELD_ROWS:
            rows = first(rows).to_batches()
            size = sum(part.num_rows for part in rows)
            if size > HELD_ROWS // 2:
                yield from rows
                rows, size = [], 0
    if rows:
        yield from first(rows).to_batches()


def snapshot_dedup(df: DataFrame, value_columns: list[str]) -> DataFrame:
    """One row per distinct snapshot with copies and first/last landing."""
    return (df.groupBy(*value_columns)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at")))


def price_target_dedup(targets: DataFrame) -> DataFrame:
    return snapshot_dedup(targets, ["symbol", "target_high", "target_low", "target_mean",
                                    "target_median", "number_of_analyst", "last_updated"])


def recommendation_dedup(recs: DataFrame) -> DataFrame:
    return snapshot_dedup(recs, ["symbol", "period", "strong_buy", "buy", "hold", "sell",
                                 "strong_sell"])


# Reference SQL (DuckDB).
RAW_TRADE_DEDUP_SQL = """
SELECT trade_id, symbol, price, volume, timestamp, conditions, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn
      FROM raw_trades) WHERE rn = 1"""

PRICE_TARGET_DEDUP_SQL = """
SELECT symbol, target_high, target_low, target_mean, target_median, number_of_analyst,
       last_updated, count(*)::BIGINT AS copies, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM raw_price_targets GROUP BY ALL"""

RECOMMENDATION_DEDUP_SQL = """
SELECT symbol, period, strong_buy, buy, hold, sell, strong_sell, count(*)::BIGINT AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_recommendations GROUP BY ALL"""

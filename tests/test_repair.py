"""Whole runs over a lasting warehouse: landings in parts, compaction, repair and recovery."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from tickvault import jobs, schemas
from tickvault.plans import repair, storage

LANDED = dt.datetime(2026, 2, 2)


def multiset(df, columns):
    return Counter(tuple(map(str, r)) for r in df.select(*columns).collect())


def test_two_runs_over_parts_equal_one(spark, sf001, scratch):
    frames = spark.read.parquet(f"{sf001}/trade_frames.parquet")
    early = F.col("received_at") < F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    for part, rows in (("a", frames.where(early)), ("b", frames.where(~early))):
        rows.write.parquet(f"{scratch}/{part}/trade_frames.parquet")
        for name in ("analyst_responses", "asset_list"):
            spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{part}/{name}.parquet")
        # A session of its own, as a later run would have.
        parts = jobs.landed_data_build(spark.newSession(), f"{scratch}/{part}", f"{scratch}/warehouse", budget=500.0, target_pct=1.0)
    whole = jobs.landed_data_build(spark, sf001, f"{scratch}/whole")
    fixed = ["symbol", "asset_name", "asset_category", "window_start", "high", "low", "trade_count"]
    assert multiset(parts, fixed) == multiset(whole, fixed)
    assert whole.agg(F.sum("trade_count")).first()[0] == jobs.trade_frame_yield(spark, sf001).agg(F.sum("accepted")).first()[0]
    assert storage.read_published(spark, f"{scratch}/warehouse/investment_screener").count() > 0


def test_readers_see_the_clustered_files(spark, scratch):
    table = f"{scratch}/raw_trades.parquet"
    rows = [(f"t{i % 7}", "BA"[i % 2], float(i), 1.0, 100 - i, [], LANDED) for i in range(20)]
    for load in (rows[:10], rows[5:]):
        storage.append_load(spark.createDataFrame(load, schemas.RAW_TRADES), table, "load")
    before = multiset(jobs.Tables(spark, scratch).raw_trades, schemas.RAW_TRADES.names)
    got = jobs.raw_trades_compaction(spark, scratch, scratch)
    assert multiset(got, schemas.RAW_TRADES.names) == before
    assert all("_rewritten" in path for path in got.inputFiles())
    ordered = [(r.symbol, r.timestamp) for r in spark.read.parquet(*sorted(got.inputFiles())).collect()]
    assert ordered == sorted(ordered)
    storage.append_load(spark.createDataFrame(rows[:1], schemas.RAW_TRADES), table, "load")
    for _ in range(2):
        assert jobs.Tables(spark, scratch).raw_trades.count() == 26
        jobs.raw_trades_compaction(spark, scratch, scratch)


def test_repair_lets_the_build_pass(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    jobs._append_raw(spark, jobs.Tables(spark, folder).raw_trades, scratch, "raw_trades")
    assert_same(jobs.warehouse_repair_build(spark, folder, scratch).toPandas(),
                duck(folder, repair.REPAIRED_BARS_SQL))
    aside = storage.read_appendable(spark, f"{scratch}/quarantined_trades", schemas.RAW_TRADES)
    kept = jobs.Tables(spark, scratch).raw_trades
    assert multiset(aside.union(kept), schemas.RAW_TRADES.names) == multiset(jobs.Tables(spark, folder).raw_trades, schemas.RAW_TRADES.names)
    count = aside.count()
    jobs.warehouse_repair_build(spark, folder, scratch)
    assert storage.read_appendable(spark, f"{scratch}/quarantined_trades", schemas.RAW_TRADES).count() == count > 0


def test_reasons_of_rows_set_aside(spark):
    rows = [("a", "A", 1.0, 1.0, 5, [], LANDED), ("a", "A", 1.0, 1.0, 5, [], LANDED), ("a", "A", 1.0, 1.0, 5, [], LANDED + dt.timedelta(1)),
            ("b", "A", None, 1.0, 5, [], LANDED), ("c", "A", 1.0, None, 5, [], LANDED), ("d", "A", 0.0, 0.0, 2 ** 60, [], LANDED)]
    got = Counter((r.trade_id, r.reason) for r in repair.rejected_trades(spark.createDataFrame(rows, schemas.RAW_TRADES)).collect())
    assert got == {("a", "replayed"): 2, ("b", "no price"): 1, ("c", "no volume"): 1, ("d", "no usable time"): 1}


def test_only_trades_with_repeated_ids_are_compared(spark, scratch, monkeypatch):
    rows = [("a", "B", 1.0, 1.0, 5, ["x"], LANDED), ("a", "B", 1.0, 1.0, 5, ["x"], LANDED), ("a", "B", 2.0, 1.0, 5, [], LANDED + dt.timedelta(1)),
            ("b", "C", 1.0, 1.0, 7, [], LANDED), ("c", "A", 1.0, 1.0, 6, [], LANDED), ("c", "A", None, 1.0, 6, [], LANDED),
            (None, "A", 1.0, 1.0, 4, [], LANDED), (None, "A", 1.0, 1.0, 3, [], LANDED + dt.timedelta(1))]
    landed, compared, first_landing = spark.createDataFrame(rows, schemas.RAW_TRADES), [], repair.first_landing
    monkeypatch.setattr(repair, "first_landing", lambda trades: compared.append(trades) or first_landing(trades))
    repair.load_usable(spark, landed, f"{scratch}/raw_trades.parquet", f"{scratch}/aside")
    assert [{r.trade_id for r in trades.collect()} for trades in compared] == [{"a", None}] * 2
    kept = jobs.Tables(spark, scratch).raw_trades
    assert sorted(kept.select("symbol", "timestamp", "price").collect()) == [("A", 4, 1.0), ("A", 6, 1.0), ("B", 5, 1.0), ("C", 7, 1.0)]
    aside = storage.read_appendable(spark, f"{scratch}/aside", schemas.RAW_TRADES)
    assert multiset(aside.union(kept), schemas.RAW_TRADES.names) == multiset(landed, schemas.RAW_TRADES.names)

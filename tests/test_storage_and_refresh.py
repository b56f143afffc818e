"""Publishing, raw-table creation, the check-gated refresh and the streaming
analyst ingest."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickvault import jobs, schemas
from tickvault.operators import bars, models
from tickvault.plans import storage, warehouse
from tickvault.streaming import ingest as sing


def test_failed_check_keeps_previous_version(spark, scratch):
    root = f"{scratch}/table"
    first = spark.createDataFrame([("A",), ("B",)], "symbol string")
    v1 = storage.publish_table(spark, first, root)

    def reject(df):
        raise RuntimeError("check failed")

    with pytest.raises(RuntimeError):
        storage.publish_table(spark, spark.createDataFrame([("C",)], "symbol string"), root,
                              check=reject)
    assert storage.current_version(spark, root) == v1
    assert sorted(r.symbol for r in storage.read_published(spark, root).collect()) == ["A", "B"]


def test_raw_tables_init_creates_only_absent_tables(spark, scratch):
    existing = f"{scratch}/raw_trades"
    row = ("id", "A", 1.0, 1.0, 1, [], None)
    storage.append_load(spark.createDataFrame([row], schemas.RAW_TRADES), existing, "old")
    created = {name: storage.create_table_if_absent(spark, f"{scratch}/{name}", schema)
               for name, schema in schemas.RAW_TABLES.items()}
    assert created == {"raw_trades": False, "raw_price_targets": True,
                       "raw_recommendations": True}
    assert storage.read_appendable(spark, existing, schemas.RAW_TRADES).count() == 1
    again = storage.create_table_if_absent(spark, f"{scratch}/raw_price_targets",
                                           schemas.RAW_PRICE_TARGETS)
    assert again is False
    assert storage.read_appendable(spark, f"{scratch}/raw_price_targets",
                                   schemas.RAW_PRICE_TARGETS).count() == 0


def test_refresh_publishes_only_checked_models(spark, sf001, scratch):
    t = jobs.Tables(spark, sf001)
    # Replayed trade ids fail the staging uniqueness check, so nothing built on
    # staging may be built; the asset dimension passes and is published.
    result = warehouse.warehouse_refresh(spark, t.raw_trades, t.raw_price_targets,
                                         t.raw_recommendations, t.asset_list, scratch)
    status = {(m, c, k): s for m, c, k, s, _ in result.rows}
    assert status[("stg_trades", "trade_id", "unique")] == "fail"
    assert status[("dim_assets", "symbol", "unique")] == "pass"
    assert {s for (m, _, _), s in status.items() if m in
            ("fct_trades", "mart_ohlcv", "mart_investment_advisor")} == {"skipped"}
    assert set(result.published) == {"dim_assets"}
    assert not storage.path_exists(spark, f"{scratch}/fct_trades")
    assert not storage.path_exists(spark, f"{scratch}/mart_ohlcv")


def test_refresh_builds_everything_on_clean_staging(spark, sf001, scratch):
    t = jobs.Tables(spark, sf001)
    clean = (t.raw_trades.dropDuplicates(["trade_id"])
             .filter("price IS NOT NULL AND volume IS NOT NULL"))
    result = warehouse.warehouse_refresh(spark, clean, t.raw_price_targets,
                                         t.raw_recommendations, t.asset_list, scratch)
    assert {s for *_, s, _ in result.rows} == {"pass"}
    assert set(result.published) == {"dim_assets", "mart_ohlcv", "mart_investment_advisor"}
    bars = storage.read_published(spark, f"{scratch}/mart_ohlcv")
    assert bars.agg(F.sum("trade_count")).first()[0] == clean.count()


def test_analyst_stream_equals_batch(spark, sf001, scratch):
    src = f"{sf001}/analyst_responses.parquet"
    for _ in range(2):  # the restart finds nothing new
        sing.drain(sing.start_analyst_ingest(spark, src, scratch, f"{scratch}/ck",
                                             available_now=True))
    cols = ["symbol", "target_high", "target_low", "target_mean", "target_median",
            "number_of_analyst", "last_updated"]
    streamed = storage.read_appendable(spark, f"{scratch}/raw_price_targets",
                                       schemas.RAW_PRICE_TARGETS)
    batch = jobs.price_target_ingest(spark, sf001)
    assert Counter(tuple(r) for r in streamed.select(cols).collect()) == \
        Counter(tuple(r) for r in batch.select(cols).collect())
    rec_cols = ["symbol", "period", "strong_buy", "buy", "hold", "sell", "strong_sell"]
    streamed_r = storage.read_appendable(spark, f"{scratch}/raw_recommendations",
                                         schemas.RAW_RECOMMENDATIONS)
    batch_r = jobs.recommendation_ingest(spark, sf001)
    assert Counter(tuple(r) for r in streamed_r.select(rec_cols).collect()) == \
        Counter(tuple(r) for r in batch_r.select(rec_cols).collect())


def test_change_log_compaction(spark, scratch):
    schema = "symbol string, total_volume double, trade_count bigint"
    root = f"{scratch}/kpis"
    storage.write_changes(spark.createDataFrame([("A", 1.0, 1), ("B", 2.0, 2)], schema), root, 0)
    storage.write_changes(spark.createDataFrame([("A", 5.0, 3)], schema), root, 1)
    st = spark.createDataFrame([], schema).schema
    before = sorted(tuple(r) for r in storage.read_latest(spark, root, ["symbol"], st).collect())
    assert before == [("A", 5.0, 3), ("B", 2.0, 2)]
    storage.compact_changes(spark, root, ["symbol"], st)
    assert sorted(tuple(r) for r in storage.read_latest(spark, root, ["symbol"], st).collect()) == before
    storage.write_changes(spark.createDataFrame([("B", 9.0, 4), ("C", 1.0, 1)], schema), root, 2)
    after = sorted(tuple(r) for r in storage.read_latest(spark, root, ["symbol"], st).collect())
    assert after == [("A", 5.0, 3), ("B", 9.0, 4), ("C", 1.0, 1)]


def test_sized_broadcast_respects_its_bound(spark):
    from tickvault.operators.joins import sized_broadcast
    df = spark.range(5)
    small = sized_broadcast(df, max_rows=10)
    large = sized_broadcast(df, max_rows=2)
    joined_small = spark.range(100).join(small, "id")
    joined_large = spark.range(100).join(large, "id")
    assert joined_small.count() == joined_large.count() == 5
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()


def test_repeated_refresh_keeps_earlier_fact_loads(spark, sf001, scratch):
    t = jobs.Tables(spark, sf001)
    clean = (t.raw_trades.dropDuplicates(["trade_id"])
             .filter("price IS NOT NULL AND volume IS NOT NULL"))
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    first = clean.filter(F.col("ingested_at") < cut)
    warehouse.warehouse_refresh(spark, first, t.raw_price_targets, t.raw_recommendations,
                                t.asset_list, scratch)
    result = warehouse.warehouse_refresh(spark, clean, t.raw_price_targets,
                                         t.raw_recommendations, t.asset_list, scratch)
    assert {s for *_, s, _ in result.rows} == {"pass"}
    fact = storage.read_appendable(spark, f"{scratch}/fct_trades", schemas.FCT_TRADES)
    assert fact.count() == clean.count()
    # The second build only aggregated the bars that newly landed trades touch.
    built = storage.read_published(spark, f"{scratch}/mart_ohlcv")
    measures = [F.round(c, 6) for c in ("open", "high", "low", "close", "volume", "avg_price", "relative_spread")]
    columns = ["symbol", "asset_name", "asset_category", "window_start", "trade_count", *measures]
    whole = bars.mart_ohlcv(models.fct_trades(models.stg_trades(clean)), t.asset_list)
    assert Counter(map(tuple, built.select(*columns).collect())) == Counter(map(tuple, whole.select(*columns).collect()))
    again = warehouse.warehouse_refresh(spark, clean, t.raw_price_targets,
                                        t.raw_recommendations, t.asset_list, scratch)
    assert {s for *_, s, _ in again.rows} == {"pass"}
    assert storage.read_appendable(spark, f"{scratch}/fct_trades",
                                   schemas.FCT_TRADES).count() == clean.count()


def test_asset_seed_csv_round_trip(spark, sf001, scratch):
    from tickvault.sources.tables import seed_csv_load
    assets = jobs.Tables(spark, sf001).asset_list
    (assets.coalesce(1).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/assets_csv"))
    loaded = seed_csv_load(spark, f"{scratch}/assets_csv")
    key = ["symbol", "asset_name", "category"]
    assert Counter(tuple(r) for r in loaded.select(key).collect()) == \
        Counter(tuple(r) for r in assets.select(key).collect())


def test_repeated_loads_keep_earlier_rows(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    for _ in range(2):
        storage.append_load(df, f"{scratch}/t", "backfill")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_change_log_with_a_missing_column_keeps_its_rows(spark, scratch):
    schema = spark.createDataFrame([], "k int, v int").schema
    assert storage.read_latest(spark, f"{scratch}/log", ["k"], schema).count() == 0
    storage.write_changes(spark.createDataFrame([(1, 5)], schema), f"{scratch}/log", 0)
    storage.write_changes(spark.createDataFrame([(2,)], "k int"), f"{scratch}/log", 1)
    assert {tuple(r) for r in storage.read_latest(spark, f"{scratch}/log", ["k"], schema).collect()} == {(1, 5), (2, None)}


def test_out_of_range_time_becomes_null(spark):
    from tickvault.functions.timefn import epoch_ms_to_timestamp
    times = spark.createDataFrame([(1769990402713,), (1769990402713000000,)], "t bigint")
    assert [r[0] is None for r in times.select(epoch_ms_to_timestamp("t")).collect()] == [False, True]

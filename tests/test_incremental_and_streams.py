"""Incremental loads, restarts and failure replay of the streaming jobs."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tickvault import jobs, schemas
from tickvault.operators import bars, dedup, models
from tickvault.plans import incremental, storage
from tickvault.streaming import ingest as sing
from tickvault.streaming import marts


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_incremental_rerun_adds_nothing(spark, sf001, scratch):
    stg = models.stg_trades(spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet"))
    fact = f"{scratch}/fct"
    first = incremental.load_incremental(spark, stg, fact, "first")
    assert first.count() == stg.count()
    again = incremental.load_incremental(spark, stg, fact, "second")
    assert again.count() == 0
    safe = incremental.load_incremental(spark, stg, fact, "third", safe=True)
    assert safe.count() == 0


def test_safe_load_completes_the_fact(spark, sf001, scratch):
    cols = ["trade_key", "symbol", "price", "volume", "trade_timestamp", "ingested_at"]
    raw = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    stg = models.stg_trades(raw)
    full = models.fct_trades(stg)
    # A fact whose last load stopped part-way through a landing second that
    # holds trade ids on both sides of the split.
    low = F.substring("trade_key", 1, 1) < "8"
    cut = (full.groupBy("ingested_at")
           .agg(F.count_if(low).alias("lo"), F.count_if(~low).alias("hi"))
           .filter("lo > 0 AND hi > 0").agg(F.max("ingested_at")).first()[0])
    cut = F.lit(cut)
    existing = full.filter((F.col("ingested_at") < cut) | ((F.col("ingested_at") == cut) & low))
    fact = f"{scratch}/fct"
    storage.append_load(existing, fact, "existing")
    strict = incremental.high_watermark_filter(stg, existing)
    added = incremental.load_incremental(spark, stg, fact, "next", safe=True)
    assert _multiset(existing, cols) + _multiset(added, cols) == _multiset(full, cols)
    # The strict load loses the rest of the boundary second.
    assert strict.count() < added.count()


def test_trade_stream_survives_a_failed_write(spark, sf001, scratch):
    table, ck = f"{scratch}/raw_trades", f"{scratch}/ck"
    frames = f"{sf001}/trade_frames.parquet"
    calls = []

    def fail_first_attempts(batch_id):
        calls.append(batch_id)
        if len(calls) <= sing.WRITE_ATTEMPTS:  # every in-place retry of the first run fails
            raise RuntimeError("injected write failure")

    q = sing.start_trade_ingest(spark, frames, table, ck, available_now=True,
                                before_write=fail_first_attempts)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    # Restart on the same checkpoint: the failed batch is replayed, once.
    sing.drain(sing.start_trade_ingest(spark, frames, table, ck, available_now=True))
    sing.drain(sing.start_trade_ingest(spark, frames, table, ck, available_now=True))
    got = storage.read_appendable(spark, table, schemas.RAW_TRADES)
    batch = jobs.trade_ingest_backfill(spark, sf001)
    cols = ["symbol", "price", "volume", "timestamp"]
    assert _multiset(got, cols) == _multiset(batch, cols)
    assert got.select("trade_id").distinct().count() == got.count()


def test_stream_marts_equal_batch_over_split_landings(spark, sf001, scratch):
    """Trades landing in two files, the second processed after a restart."""
    raw = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    landing = f"{scratch}/landing"
    raw.filter(F.col("ingested_at") < cut).write.parquet(f"{landing}/part1")
    bars_root, ck = f"{scratch}/bars", f"{scratch}/ck"
    assets = spark.read.schema(schemas.ASSET_LIST).parquet(f"{sf001}/asset_list.parquet")
    src = f"{landing}/*"
    sing.drain(marts.start_bars_stream(spark, src, bars_root, ck, available_now=True,
                                       compact_every=1))
    raw.filter(F.col("ingested_at") >= cut).write.parquet(f"{landing}/part2")
    sing.drain(marts.start_bars_stream(spark, src, bars_root, ck, available_now=True,
                                       compact_every=1))
    assert storage.compacted_base(spark, bars_root) is not None
    got = marts.read_bars(spark, bars_root, assets)
    want = jobs.mart_ohlcv(spark, sf001)
    cols = ["symbol", "window_start", "open", "close", "trade_count"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_dedup_stream_keeps_first_landing_across_batches(spark, sf001, scratch):
    raw = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    landing = f"{scratch}/landing"
    raw.filter(F.col("ingested_at") < cut).write.parquet(f"{landing}/part1")
    table, ck = f"{scratch}/dedup", f"{scratch}/ck"
    sing.drain(marts.start_dedup_stream(spark, f"{landing}/*", table, ck, available_now=True))
    raw.filter(F.col("ingested_at") >= cut).write.parquet(f"{landing}/part2")
    sing.drain(marts.start_dedup_stream(spark, f"{landing}/*", table, ck, available_now=True))
    got = storage.read_appendable(spark, table, schemas.RAW_TRADES)
    want = jobs.raw_trade_dedup(spark, sf001)
    cols = ["trade_id", "symbol", "timestamp", "ingested_at"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_dedup_stream_keeps_no_trade_values_in_its_state(spark, scratch):
    """The earliest copy in a batch wins wherever it lies; a later replay is dropped, also after a restart."""
    def land(*rows):
        trades = [(key, symbol, price, 1.0, 5, ["x"], datetime(2026, 2, 2, 0, 0, second)) for key, symbol, price, second in rows]
        spark.createDataFrame(trades, schemas.RAW_TRADES).write.mode("append").parquet(f"{scratch}/raw")
        marts.start_dedup_stream(spark, f"{scratch}/raw", f"{scratch}/once", f"{scratch}/ck", available_now=True).awaitTermination()
        got = storage.read_appendable(spark, f"{scratch}/once", schemas.RAW_TRADES).collect()
        return sorted((r.trade_id, r.symbol, r.price, r.conditions, r.ingested_at.second) for r in got)

    once = [("a", "A", 1.0, ["x"], 1), ("b", "A", 1.0, ["x"], 3)]
    assert land(*[("a", "A", 9.0, 9)] * 50, ("b", "A", 1.0, 3), ("a", "A", 1.0, 1), ("a", "A", 5.0, 5)) == once
    assert land(("b", "B", 7.0, 8), ("c", "C", None, 9)) == [*once, ("c", "C", None, ["x"], 9)]
    state = spark.read.format("statestore").load(f"{scratch}/ck")
    assert state.select("key.*").columns == ["trade_id"]
    assert state.where("value IS NOT NULL").select("value.*").distinct().count() <= 1


def test_first_copies_folds_many_batches():
    ids = [None, "b", "a", "b"]
    batches = [pa.record_batch({"trade_id": ids, "ingested_at": [9 - i % 7, 8, i, 7]}) for i in range(60_000)]
    got = pa.Table.from_batches(dedup.first_copies(iter(batches))).to_pylist()
    assert got == [{"trade_id": None, "ingested_at": 3}, {"trade_id": "a", "ingested_at": 0}, {"trade_id": "b", "ingested_at": 7}]


def test_first_copies_holds_few_rows_of_different_ids():
    read = []

    def batches():
        for i in range(100):
            read.append(i)
            ids = [f"{i}-{j}" for j in range(9_999)]
            yield pa.record_batch({"trade_id": [*ids, "often"], "ingested_at": [i] * 10_000})

    copies = dedup.first_copies(batches())
    got = [next(copies)]
    assert len(read) < 20
    ids = pa.Table.from_batches([*got, *copies])["trade_id"].to_pylist()
    assert len(set(ids)) == 999_901 and ids.count("often") < 10 and len(ids) == 999_900 + ids.count("often")


def test_approximate_reports_within_bounds(spark, sf001):
    raw = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    exact = {r.ingest_date: r.n for r in raw.groupBy(F.to_date("ingested_at").alias("ingest_date"))
             .agg(F.countDistinct("trade_id").alias("n")).collect()}
    for r in jobs.trade_id_distinct_approx(spark, sf001).collect():
        assert abs(r.distinct_trade_ids_est - exact[r.ingest_date]) <= 0.05 * exact[r.ingest_date]
    prices = {}
    for r in raw.filter(F.col("price").isNotNull()).select("symbol", "price").collect():
        prices.setdefault(r.symbol, []).append(r.price)
    for r in jobs.trade_price_quantiles_approx(spark, sf001).collect():
        ps = sorted(prices[r.symbol])
        n = len(ps)
        assert r.prices == n
        for q, got in ((0.5, r.p50_price), (0.9, r.p90_price)):
            lo = ps[max(0, int(q * n - 0.01 * n) - 1)]
            hi = ps[min(n - 1, int(q * n + 0.01 * n))]
            assert lo <= got <= hi or abs(got - ps[min(n - 1, int(q * n))]) <= 0.02 * abs(got)


def test_interval_trigger_stops_gracefully_and_resumes(spark, sf001, scratch):
    frames_all = spark.read.parquet(f"{sf001}/trade_frames.parquet")
    landing = f"{scratch}/frames"
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    frames_all.filter(F.col("received_at") < cut).write.parquet(f"{landing}/a")
    table, ck = f"{scratch}/raw", f"{scratch}/ck"
    q = sing.start_trade_ingest(spark, f"{landing}/*", table, ck, processing_time="2 seconds",
                                max_files_per_trigger=1)
    sing.stop_gracefully(q)
    first = storage.read_appendable(spark, table, schemas.RAW_TRADES).count()
    frames_all.filter(F.col("received_at") >= cut).write.parquet(f"{landing}/b")
    q = sing.start_trade_ingest(spark, f"{landing}/*", table, ck, processing_time="2 seconds",
                                max_files_per_trigger=1)
    sing.stop_gracefully(q)
    got = storage.read_appendable(spark, table, schemas.RAW_TRADES)
    want = jobs.trade_ingest_backfill(spark, sf001)
    cols = ["symbol", "price", "volume", "timestamp"]
    assert 0 < first < got.count()
    assert _multiset(got, cols) == _multiset(want, cols)


def test_late_trade_restates_its_old_bar(spark, scratch):
    from tickvault.plans import restatement
    import datetime as dt
    s0, s1 = dt.datetime(2026, 2, 15, 23, 0, 5), dt.datetime(2026, 2, 16, 9, 0, 0)
    t = 1771196400000  # 2026-02-15 23:00:00 UTC
    rows = [("a", "ZNTQ", 10.0, 1.0, t + 1000, [], s0),
            ("b", "ZNTQ", 12.0, 2.0, t + 2000, [], s0),
            ("c", "ZNTQ", 9.0, 1.0, t + 500, [], s1),       # lands ten hours late
            ("d", "GCZU", 5.0, 1.0, t + 36000000, [], s1)]  # a new trade in a new hour
    raw = spark.createDataFrame(rows, schemas.RAW_TRADES)
    assets = spark.createDataFrame([("ZNTQ", "Z", "Stock")], schemas.ASSET_LIST)
    table = f"{scratch}/bars"
    before = raw.filter(F.col("ingested_at") < F.lit(s1))
    restatement.publish_bars(spark, bars.mart_ohlcv(models.fct_trades(models.stg_trades(before)), assets), table)
    since = "2026-02-16 00:00:00"
    got = restatement.restate_late_bars(spark, raw, assets, table, since, f"{scratch}/work")
    r = got.collect()
    assert [(x.symbol, x.old_trade_count, x.new_trade_count, x.new_open, x.new_close)
            for x in r] == [("ZNTQ", 2, 3, 9.0, 12.0)]
    refreshed = restatement.refresh_touched_bars(spark, raw, assets, table, since)
    assert sorted((x.symbol, x.trade_count) for x in refreshed.collect()) == \
        [("GCZU", 1), ("ZNTQ", 3)]
    current = restatement.read_bars(spark, table)
    want = bars.mart_ohlcv(models.fct_trades(models.stg_trades(raw)), assets)
    cols = ["symbol", "window_start", "open", "close", "trade_count", "asset_category"]
    assert _multiset(current, cols) == _multiset(want, cols)


def test_latest_price_and_kpi_streams_over_split_landings(spark, sf001, scratch):
    raw = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00"))
    landing = f"{scratch}/landing"
    raw.filter(F.col("ingested_at") < cut).write.parquet(f"{landing}/part1")
    src = f"{landing}/*"
    prices, kpis = f"{scratch}/prices", f"{scratch}/kpis"
    for part in ("part1", "part2"):
        if part == "part2":
            raw.filter(F.col("ingested_at") >= cut).write.parquet(f"{landing}/part2")
        sing.drain(marts.start_latest_price_stream(spark, src, prices, f"{scratch}/ck1",
                                                   available_now=True))
        sing.drain(marts.start_asset_kpi_stream(spark, src, kpis, f"{scratch}/ck2",
                                                available_now=True))
    cols_p = ["symbol", "current_price", "last_trade_timestamp"]
    assert _multiset(marts.read_latest_prices(spark, prices), cols_p) == \
        _multiset(jobs.latest_price(spark, sf001), cols_p)
    got = {r.symbol: (r.trade_count, round(r.total_volume, 6))
           for r in marts.read_asset_kpis(spark, kpis).collect()}
    want = {r.symbol: (r.trade_count, round(r.total_volume, 6))
            for r in jobs.asset_kpi_totals(spark, sf001).collect()}
    assert got == want


def test_streams_on_a_new_checkpoint_add_to_their_tables(spark, scratch):
    schema = schemas.RAW_TRADES
    def land(price, t, trade):
        row = (trade, "A", price, 1.0, t, [], datetime(2026, 2, 2))
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/raw")
    land(1.0, 1000, "a")
    marts.start_latest_price_stream(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/c1", available_now=True).awaitTermination()
    land(2.0, 2000, "b")
    marts.start_latest_price_stream(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/c2", available_now=True).awaitTermination()
    assert [r.current_price for r in marts.read_latest_prices(spark, f"{scratch}/out").collect()] == [2.0]
    for c in ("d1", "d2"):
        marts.start_dedup_stream(spark, f"{scratch}/raw", f"{scratch}/dedup", f"{scratch}/{c}", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/dedup").count() == 4


def test_full_refresh_replaces_earlier_loads(spark, sf001, scratch):
    stg = models.stg_trades(spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet").limit(50))
    for full in (False, False, True, False):
        incremental.load_incremental(spark, stg, f"{scratch}/fact", "same", full_refresh=full)
        assert storage.read_appendable(spark, f"{scratch}/fact", schemas.FCT_TRADES).count() == 50

"""One function per named query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs whose
purpose includes writing a table (the marts, the fact, ingest and dedup
outputs) return what they wrote, read back; the others return the computed
DataFrame.  Tables go to a fresh folder of the shared work folder, or to
``warehouse`` where a job takes one: a lasting folder in which ingests add to the
raw tables and builds replace the marts.  It can be a later job's ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import advisor as adv
from tickvault.operators import bars, candles, dedup, ingest, models, quality, reports, screener, targets
from tickvault.plans import daily_build, extract, history, incremental, repair, restatement, storage, warehouse
from tickvault.session import run_dir
from tickvault.sources import Tables, spread, table_path
from tickvault.streaming import ingest as streaming_ingest
from tickvault.streaming import marts as streaming_marts

SCREENER_BUDGET = 10_000.0
SCREENER_TARGET_PCT = 10.0
WATCHLIST = "ZNTQ, KALDEX:BTCUSD ,,GCZU"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _table(spark: SparkSession, warehouse_dir: str | None, name: str) -> str:
    """Folder of a built table, in the warehouse or in a new folder of this run."""
    return f"{warehouse_dir or run_dir(spark, name)}/{name}"


def _append_raw(spark: SparkSession, rows: DataFrame, warehouse_dir: str | None, name: str) -> DataFrame:
    """Add a load to a raw table, created if absent; returns the load."""
    table = table_path(warehouse_dir or run_dir(spark, name), name)
    storage.create_table_if_absent(spark, table, schemas.TABLES[name])
    written = storage.append_load(rows, table, "load")
    return spark.read.schema(schemas.TABLES[name]).parquet(written)


def _fact(t: Tables) -> DataFrame:
    return models.fct_trades(models.stg_trades(t.raw_trades))


def _advisor(t: Tables) -> DataFrame:
    return adv.mart_investment_advisor(t.raw_trades, t.asset_list,
                                       t.raw_price_targets, t.raw_recommendations)


def _written_advisor(spark: SparkSession, t: Tables) -> DataFrame:
    """The advisor written once to the shared folder and read back.

    The screener passes over the advisor several times (range cut points,
    ranking, the top asset); reading a written per-symbol table keeps each pass
    from rebuilding it from the raw trades."""
    path = f"{run_dir(spark, 'mart_investment_advisor')}/advisor"
    _advisor(t).write.parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------------- ingest

def trade_ingest_backfill(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Batch load of landed frames into a raw trades table (created if absent)."""
    trades = ingest.decode_trades(spread(_t(spark, data_dir).trade_frames))
    return _append_raw(spark, trades, warehouse_dir, "raw_trades")


def trade_frame_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed frame: whether it is a trade frame, its element count and how many ticks the
    ingest keeps (a feed-health view)."""
    return ingest.frame_yield(spread(_t(spark, data_dir).trade_frames))


def trade_frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected frames and elements, written to a quarantine table with the frame text."""
    t = _t(spark, data_dir)
    table = f"{run_dir(spark, 'trade_frame_rejects')}/quarantine"
    storage.append_load(ingest.frame_rejects(spread(t.trade_frames)), table, "backfill")
    return (spark.read.option("basePath", table).parquet(table)
            .select("frame_id", "element_index", "reason"))


def watchlist_trade_ingest(spark: SparkSession, data_dir: str, watchlist: str = WATCHLIST) -> DataFrame:
    """Trade ingest limited to the symbols of a comma-separated watchlist setting (exact match
    after trimming each entry)."""
    trades = ingest.decode_trades(spread(_t(spark, data_dir).trade_frames))
    return ingest.symbol_subscription_filter(trades, watchlist)


def price_target_ingest(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Accepted price-target responses appended to the raw price-target table, one row per
    response, without dedup."""
    landed = ingest.price_target_ingest(spread(_t(spark, data_dir).analyst_responses))
    return _append_raw(spark, landed, warehouse_dir, "raw_price_targets")


def recommendation_ingest(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Accepted recommendation responses appended to the raw recommendation table, up to
    three rows per response."""
    ratings = ingest.recommendation_ingest(spread(_t(spark, data_dir).analyst_responses))
    return _append_raw(spark, ratings, warehouse_dir, "raw_recommendations")


def analyst_ingest(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every response into both raw analyst tables; rows written per response.

    Responses are decoded once and the decoded rows are checkpointed to the
    shared folder, so the two table writes and the report share one parse."""
    t = _t(spark, data_dir)
    path = f"{run_dir(spark, 'analyst_ingest')}/decoded"
    ingest.analyst_decoded(spread(t.analyst_responses)).write.parquet(path)
    decoded = spark.read.parquet(path)
    _append_raw(spark, ingest.price_targets_from(decoded), warehouse_dir, "raw_price_targets")
    _append_raw(spark, ingest.recommendations_from(decoded), warehouse_dir, "raw_recommendations")
    return decoded.select("response_id", "endpoint", "rows_written")


def landed_data_build(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, watchlist: str | None = None,
                      budget: float = SCREENER_BUDGET, target_pct: float = SCREENER_TARGET_PCT) -> DataFrame:
    """The whole run: landed frames and responses into the raw tables, then the daily build and the
    screener for a budget and a 3-month target in percent.  Returns the published bars.

    A later run adds its own landings to the same warehouse.  ``watchlist`` limits the trades
    to some symbols.  Models downstream of a failed check keep their published state; the
    run then ends with an error that names the checks."""
    root = warehouse_dir or run_dir(spark, "warehouse")
    trades = ingest.decode_trades(spread(_t(spark, data_dir).trade_frames))
    _append_raw(spark, ingest.symbol_subscription_filter(trades, watchlist) if watchlist else trades, root, "raw_trades")
    analyst_ingest(spark, data_dir, root)
    landed = _t(spark, root)
    result = warehouse.warehouse_refresh(spark, landed.raw_trades, landed.raw_price_targets, landed.raw_recommendations,
                                         _t(spark, data_dir).asset_list, root)
    _stop_on_failures(result)
    advice = storage.read_published(spark, f"{root}/mart_investment_advisor")
    storage.publish_table(spark, screener.investment_screener(advice, budget, target_pct), f"{root}/investment_screener")
    return restatement.read_bars(spark, f"{root}/mart_ohlcv")


def analyst_response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the analyst fetches: responses, equity responses and empty bodies per endpoint
    and HTTP status."""
    return ingest.response_status_summary(_t(spark, data_dir).analyst_responses)


def raw_tables_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create absent raw tables (none are absent here) and report their sizes."""
    t = _t(spark, data_dir)
    storage.raw_tables_init(spark, data_dir, schemas.RAW_TABLES)
    parts = [getattr(t, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(storage.table_columns(spark, table_path(data_dir, name)))).alias("column_count"))
             for name in schemas.RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------- models

def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw trades (epoch-ms time as a timestamp), published for SQL."""
    return storage.materialize_view(models.stg_trades(_t(spark, data_dir).raw_trades),
                                    "stg_trades")


def stg_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw price targets, passed through and published for SQL."""
    return storage.materialize_view(
        models.stg_price_targets(_t(spark, data_dir).raw_price_targets), "stg_price_targets")


def stg_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw rating counts, passed through and published for SQL."""
    return storage.materialize_view(
        models.stg_recommendations(_t(spark, data_dir).raw_recommendations),
        "stg_recommendations")


def dim_assets(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The asset list published as the dimension table (values copied exactly)."""
    root = _table(spark, warehouse_dir, "dim_assets")
    storage.publish_table(spark, models.dim_assets(_t(spark, data_dir).asset_list), root)
    return storage.read_published(spark, root, schemas.ASSET_LIST)


def fct_trades(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Full build of the fact, clustered by symbol and trade time."""
    root = _table(spark, warehouse_dir, "fct_trades")
    storage.publish_table(spark, _fact(_t(spark, data_dir)), root, ["symbol", "trade_timestamp"])
    return storage.read_published(spark, root, schemas.FCT_TRADES)


def max_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade data's high-water mark: its latest landing second (the epoch when empty)."""
    return incremental.max_ingested_at(_t(spark, data_dir).raw_trades)


def staged_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the daily incremental loads from an empty fact; rows appended and fact size
    per day."""
    t = _t(spark, data_dir)
    fact_path = f"{run_dir(spark, 'fct_trades')}/fct_trades"
    return incremental.replay_daily_loads(spark, models.stg_trades(t.raw_trades), fact_path)


def incremental_daily_build(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the trades landed since the last build, bring the published bars up to date, and report
    per landing day what changed.  Missed days are made up for in one pass."""
    t = _t(spark, data_dir)
    return daily_build.daily_build(spark, t.raw_trades, t.asset_list, warehouse_dir or run_dir(spark, "warehouse"))


def _own_raw_trades(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> str:
    """The warehouse to change the raw trades of: the one given, or a new one that starts with those landed."""
    if warehouse_dir is None:
        warehouse_dir = run_dir(spark, "warehouse")
        _append_raw(spark, _t(spark, data_dir).raw_trades, warehouse_dir, "raw_trades")
    return warehouse_dir


def raw_trades_compaction(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rewrite a warehouse's raw trades clustered by (symbol, timestamp); its readers see the new
    files once all are complete.  Without a warehouse, a copy of the landed trades is rewritten."""
    root = _own_raw_trades(spark, data_dir, warehouse_dir)
    storage.rewrite_raw(spark, table_path(root, "raw_trades"), schemas.RAW_TRADES, ["symbol", "timestamp"])
    return _t(spark, root).raw_trades


def warehouse_repair_build(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Unblock a daily build: move raw trades with nulls and replays to ``quarantined_trades``, then
    build, check and publish all tables.  Returns the published bars.

    Without a warehouse, a new one starts with the landed trades, which are divided on their way in."""
    t, root = _t(spark, data_dir), warehouse_dir or run_dir(spark, "warehouse")
    raw_table, quarantine = table_path(root, "raw_trades"), f"{root}/quarantined_trades"
    if warehouse_dir is None:
        repair.load_usable(spark, t.raw_trades, raw_table, quarantine)
    else:
        repair.set_aside(spark, raw_table, quarantine)
    result = warehouse.warehouse_refresh(spark, _t(spark, root).raw_trades, t.raw_price_targets, t.raw_recommendations,
                                         t.asset_list, root)
    _stop_on_failures(result)
    return restatement.read_bars(spark, f"{root}/mart_ohlcv")


def _stop_on_failures(result: warehouse.RefreshResult) -> None:
    if result.failed:
        raise RuntimeError(f"failed checks: {[row[:3] for row in result.rows if row[3] == 'fail']}")


def raw_trades_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten landed trades, unchanged (a quick look at the raw table)."""
    return storage.table_preview(_t(spark, data_dir).raw_trades, 10)


# ----------------------------------------------------------------------- bars

def mart_ohlcv(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Hourly bars, published by date and clustered by (asset_category, symbol, window_start)."""
    t = _t(spark, data_dir)
    root = _table(spark, warehouse_dir, "mart_ohlcv")
    restatement.publish_bars(spark, bars.mart_ohlcv(_fact(t), t.asset_list), root)
    return restatement.read_bars(spark, root)


def _bars(t: Tables) -> DataFrame:
    return bars.mart_ohlcv(_fact(t), t.asset_list)


def symbol_alias_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars with mis-spelled symbols folded into their listed symbol."""
    t = _t(spark, data_dir)
    return bars.symbol_alias_bars(_fact(t), t.asset_list)


def hourly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken hourly price line per traded symbol, with its rate of change."""
    return bars.hourly_price_trend(_bars(_t(spark, data_dir)))


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per symbol and UTC trade date, by the hourly bars' rules."""
    return bars.daily_ohlcv(_fact(_t(spark, data_dir)))


def minute_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars per symbol, by the hourly bars' rules."""
    return bars.minute_ohlcv(_fact(_t(spark, data_dir)))


def bar_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check that the hourly bars are internally consistent and account for every
    usable trade."""
    t = _t(spark, data_dir)
    return bars.bar_consistency(_bars(t), _fact(t))


def category_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, trades and active symbols per asset category and hour (unlisted symbols under
    "")."""
    return reports.category_hourly_totals(_bars(_t(spark, data_dir)))


def category_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals per asset category over all time."""
    return reports.category_kpi_totals(_bars(_t(spark, data_dir)))


def most_volatile_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty hourly bars with the largest relative spread."""
    return reports.most_volatile_hours(_bars(_t(spark, data_dir)))


def dashboard_extract(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The dashboard's data as CSV files with a header: price candles, totals and the advisor.  Returns the candles.

    Each symbol's whole history is condensed to at most 200 candles."""
    t = _t(spark, data_dir)
    return extract.publish_extract(spark, candles.price_candles(_fact(t), t.asset_list), _advisor(t),
                                   _table(spark, warehouse_dir, "dashboard_extract"))


def asset_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals per symbol: volume and trade count over usable trades, replays counted."""
    return reports.asset_kpi_totals(_t(spark, data_dir).raw_trades)


def top_symbols_by_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most actively traded symbols."""
    return reports.top_symbols_by_trades(reports.asset_kpi_totals(_t(spark, data_dir).raw_trades))


def symbol_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: first and last trade, trade count and active hours."""
    return reports.symbol_activity_span(_fact(_t(spark, data_dir)))


# ----------------------------------------------------------------------- advisor

def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and time of each symbol's latest trade by (time, id)."""
    return adv.latest_price(_t(spark, data_dir).raw_trades)


def latest_price_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's current analyst price target (latest snapshot)."""
    return adv.latest_price_target(_t(spark, data_dir).raw_price_targets)


def latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's current rating counts (latest period, latest landing)."""
    return adv.latest_recommendation(_t(spark, data_dir).raw_recommendations)


def mart_investment_advisor(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The advisor snapshot, published clustered by symbol: latest price, targets, ratings,
    upside, 3-month gain and consensus."""
    root = _table(spark, warehouse_dir, "mart_investment_advisor")
    storage.publish_table(spark, _advisor(_t(spark, data_dir)), root, ["symbol"])
    return storage.read_published(spark, root)


def consensus_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus rating history: each symbol's rating for every month with counts."""
    return adv.consensus_by_period(_t(spark, data_dir).raw_recommendations)


def daily_advisor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advisor as each daily build would have shown it, per day and traded symbol."""
    t = _t(spark, data_dir)
    return history.daily_advisor_history(t.raw_trades, t.raw_price_targets,
                                         t.raw_recommendations)


def advisor_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and build day, the advisor fields that differ from the build of the day before."""
    t = _t(spark, data_dir)
    return history.advisor_change_log(t.raw_trades, t.raw_price_targets, t.raw_recommendations)


def advisor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consensus rating, the estimated gain beside how prices moved in the week after."""
    return history.advisor_backtest(daily_advisor_history(spark, data_dir))


def price_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price target a symbol has had, with the time it came into force and was replaced."""
    return targets.price_target_history(_t(spark, data_dir).raw_price_targets)


def investment_screener(spark: SparkSession, data_dir: str, budget: float = SCREENER_BUDGET,
                        target_pct: float = SCREENER_TARGET_PCT) -> DataFrame:
    """The screener for a budget and a 3-month target in percent: every advisor asset ranked,
    with shares, profit and pass/fail."""
    t = _t(spark, data_dir)
    return screener.investment_screener(_written_advisor(spark, t), budget, target_pct)


def rank_by_estimated_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten assets with the highest estimated 3-month gain."""
    return screener.rank_by_estimated_gain(_advisor(_t(spark, data_dir)), 10)


def screener_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored screener request answered for every advisor asset."""
    t = _t(spark, data_dir)
    return screener.screener_for_requests(t.screener_requests, _written_advisor(spark, t))


def best_asset_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored request: assets meeting its target and what the top asset would earn."""
    t = _t(spark, data_dir)
    return screener.best_asset_per_request(t.screener_requests, _written_advisor(spark, t))


# ----------------------------------------------------------------------- quality

def trade_id_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids occurring more than once in staging (no rows: the check passes)."""
    return quality.check_unique(models.stg_trades(_t(spark, data_dir).raw_trades), "trade_id")


def trade_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the staged-trade columns that must be filled."""
    stg = models.stg_trades(_t(spark, data_dir).raw_trades)
    return quality.check_not_null(stg, ["trade_id", "symbol", "price", "volume", "trade_timestamp"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen checks over every model built in memory; nothing is written.

    Each model is checked on its own rows, the fact included."""
    t = _t(spark, data_dir)
    stg = models.stg_trades(t.raw_trades)
    fact = models.fct_trades(stg)
    stg_checks = quality.model_checks("stg_trades", stg, *quality.DECLARED_CHECKS["stg_trades"])
    fct_checks = quality.model_checks("fct_trades", fact, *quality.DECLARED_CHECKS["fct_trades"])
    built = {
        "dim_assets": models.dim_assets(t.asset_list),
        "mart_ohlcv": bars.mart_ohlcv(fact, t.asset_list),
        "mart_investment_advisor": adv.mart_investment_advisor(
            t.raw_trades, t.asset_list, t.raw_price_targets, t.raw_recommendations),
    }
    others = {m: quality.DECLARED_CHECKS[m] for m in built}
    parts = [stg_checks, quality.quality_report(built, others).drop("passed"), fct_checks]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("passed", F.col("failures") == 0)


def warehouse_refresh(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The daily build: every declared check with pass, fail or skipped (models downstream of a
    failure are not built)."""
    t = _t(spark, data_dir)
    result = warehouse.warehouse_refresh(spark, t.raw_trades, t.raw_price_targets,
                                         t.raw_recommendations, t.asset_list,
                                         warehouse_dir or run_dir(spark, "warehouse"))
    return warehouse.refresh_report(spark, result)


# ----------------------------------------------------------------------- dedup

def raw_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades without replayed inserts (first landing per id), written as a new table."""
    root = f"{run_dir(spark, 'raw_trades_dedup')}/raw_trades_dedup"
    storage.publish_table(spark, dedup.first_landing(_t(spark, data_dir).raw_trades), root)
    return storage.read_published(spark, root, schemas.RAW_TRADES)


def price_target_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-target snapshots collapsed to distinct snapshots with copy counts."""
    return dedup.price_target_dedup(_t(spark, data_dir).raw_price_targets)


def recommendation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating snapshots collapsed to distinct snapshots with copy counts."""
    return dedup.recommendation_dedup(_t(spark, data_dir).raw_recommendations)


# ----------------------------------------------------------------------- reports

def unknown_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols missing from the asset list, and whether trimming and upper-casing would
    match one."""
    t = _t(spark, data_dir)
    return reports.unknown_symbol_report(t.raw_trades, t.asset_list)


def analyst_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traded symbol: listed, has targets, has ratings, is a pair (where the advisor falls
    back to zeros)."""
    t = _t(spark, data_dir)
    return reports.analyst_coverage_gaps(t.raw_trades, t.raw_price_targets,
                                         t.raw_recommendations, t.asset_list)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, rows landed over an hour late, and the worst delay in seconds."""
    return reports.late_arrival_report(_t(spark, data_dir).raw_trades)


def ingest_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing throughput per minute: rows, symbols and late rows."""
    return reports.ingest_volume_by_minute(_t(spark, data_dir).raw_trades)


def trade_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per symbol."""
    return reports.trade_price_quantiles_approx(_t(spark, data_dir).raw_trades)


def trade_id_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows and an approximate count of distinct trade ids."""
    return reports.trade_id_distinct_approx(_t(spark, data_dir).raw_trades)


# ----------------------------------------------------------------------- streams

def _run_twice(start) -> None:
    """Drain the stream, then restart it on the same checkpoint: the restart
    finds nothing new and must add nothing."""
    for _ in range(2):
        streaming_ingest.drain(start())


def trade_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames read as a stream into a raw trades table."""
    root = run_dir(spark, "trade_ingest_stream")
    table = f"{root}/raw_trades"
    _run_twice(lambda: streaming_ingest.start_trade_ingest(
        spark, table_path(data_dir, "trade_frames"), table, f"{root}/_checkpoint",
        available_now=True))
    return storage.read_appendable(spark, table, schemas.RAW_TRADES)


def analyst_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst responses read as a stream into both raw analyst tables; rows written per
    response."""
    root = run_dir(spark, "analyst_ingest_stream")
    _run_twice(lambda: streaming_ingest.start_analyst_ingest(
        spark, table_path(data_dir, "analyst_responses"), root, f"{root}/_checkpoint",
        available_now=True))
    return (spark.read.option("basePath", f"{root}/ingest_report")
            .parquet(f"{root}/ingest_report").select("response_id", "endpoint", "rows_written"))


def ohlcv_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars kept current from raw trades read as a stream; late trades always count."""
    t = _t(spark, data_dir)
    root = run_dir(spark, "ohlcv_bars_stream")
    _run_twice(lambda: streaming_marts.start_bars_stream(
        spark, table_path(data_dir, "raw_trades"), f"{root}/mart_ohlcv",
        f"{root}/_checkpoint", available_now=True))
    return streaming_marts.read_bars(spark, f"{root}/mart_ohlcv", t.asset_list)


def target_reached_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's first trade at or above the median target known when it landed, from raw trades
    read as a stream."""
    t = _t(spark, data_dir)
    root = run_dir(spark, "target_reached_stream")
    _run_twice(lambda: streaming_marts.start_target_alerts(
        spark, table_path(data_dir, "raw_trades"), lambda: t.raw_price_targets, f"{root}/alerts",
        f"{root}/_checkpoint", available_now=True))
    return streaming_marts.read_target_alerts(spark, f"{root}/alerts")


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest price maintained from raw trades read as a stream."""
    root = run_dir(spark, "latest_price_stream")
    _run_twice(lambda: streaming_marts.start_latest_price_stream(
        spark, table_path(data_dir, "raw_trades"), f"{root}/latest_price",
        f"{root}/_checkpoint", available_now=True))
    return streaming_marts.read_latest_prices(spark, f"{root}/latest_price")


def asset_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume and trade-count totals per symbol from raw trades read as a stream."""
    root = run_dir(spark, "asset_kpi_stream")
    _run_twice(lambda: streaming_marts.start_asset_kpi_stream(
        spark, table_path(data_dir, "raw_trades"), f"{root}/asset_kpis",
        f"{root}/_checkpoint", available_now=True))
    return streaming_marts.read_asset_kpis(spark, f"{root}/asset_kpis")


def raw_trade_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades read as a stream, passing each trade id once (its first landing)."""
    root = run_dir(spark, "raw_trade_dedup_stream")
    table = f"{root}/raw_trades_dedup"
    _run_twice(lambda: streaming_marts.start_dedup_stream(
        spark, table_path(data_dir, "raw_trades"), table, f"{root}/_checkpoint",
        available_now=True))
    return storage.read_appendable(spark, table, schemas.RAW_TRADES)


# ----------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the jobs defined in this module return.

RAW_TABLES_INIT_SQL = """
SELECT 'raw_trades' AS table_name, count(*)::BIGINT AS row_count, 7 AS column_count
FROM raw_trades
UNION ALL SELECT 'raw_price_targets', count(*)::BIGINT, 8 FROM raw_price_targets
UNION ALL SELECT 'raw_recommendations', count(*)::BIGINT, 8 FROM raw_recommendations"""

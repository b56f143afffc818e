"""One lasting warehouse folder: ingests add to it, builds replace its marts."""

import pytest

from tickvault import jobs
from tickvault.__main__ import main
from tickvault.plans import storage


def test_ingested_tables_feed_the_builds(spark, sf001, scratch):
    first = jobs.trade_ingest_backfill(spark, sf001, scratch).count()
    jobs.analyst_ingest(spark, sf001, scratch)
    jobs.Tables(spark, sf001).asset_list.write.parquet(f"{scratch}/asset_list.parquet")
    landed = jobs.Tables(spark, scratch)
    assert landed.raw_trades.count() == first
    assert landed.raw_trades.columns == jobs.Tables(spark, sf001).raw_trades.columns
    assert {r.status for r in jobs.warehouse_refresh(spark, scratch, scratch).collect()} == {"pass"}
    before = storage.read_published(spark, f"{scratch}/mart_ohlcv").agg({"trade_count": "sum"}).first()[0]
    jobs.trade_ingest_backfill(spark, sf001, scratch)
    assert jobs.Tables(spark, scratch).raw_trades.count() == 2 * first
    jobs.mart_ohlcv(spark, scratch, scratch)
    after = storage.read_published(spark, f"{scratch}/mart_ohlcv").agg({"trade_count": "sum"}).first()[0]
    assert (before, after) == (first, 2 * first)


def test_screener_takes_the_users_budget_and_target(spark, sf001):
    rows = jobs.investment_screener(spark, sf001, budget=500.0, target_pct=-1000.0).collect()
    assert rows and all("Pass" in r.meets_target for r in rows)
    assert all(abs(r.shares_to_buy * r.current_price - 500) < 0.01 for r in rows if r.current_price > 1)


def test_an_input_that_a_job_does_not_take_is_refused(capsys):
    with pytest.raises(SystemExit):
        main(["mart_ohlcv", "folder", "--budget", "5"])
    assert "takes no budget" in capsys.readouterr().err

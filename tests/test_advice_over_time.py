"""Targets, alerts and advice as they stood at each time, on hand-worked rows and against their SQL."""

import datetime as dt

import pytest

from helpers import assert_same, duck
from tickvault import jobs, schemas
from tickvault.operators import targets
from tickvault.plans import history
from tickvault.streaming import marts

DAY = [dt.datetime(2026, 2, 2 + i, 9) for i in range(10)]


def target(symbol, median, date, landed):
    return symbol, median + 5, median - 5, median, median, 3, date, landed


def trade(key, symbol, price, time, landed):
    return key, symbol, price, None, time, [], landed


@pytest.mark.parametrize("name, sql", [
    ("price_target_history", targets.PRICE_TARGET_HISTORY_SQL), ("target_reached_stream", targets.TARGET_REACHED_SQL),
    ("advisor_change_log", history.ADVISOR_CHANGE_LOG_SQL), ("advisor_backtest", history.ADVISOR_BACKTEST_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{folder}").toPandas(), duck(f"{data_root}/{folder}", sql))


def test_targets_change_only_with_newer_dates(spark):
    rows = [target("A", 100.0, "2026-01-10", DAY[0]), target("A", 100.0, "2026-01-10", DAY[1]), target("A", 80.0, "2026-01-05", DAY[2]),
            target("A", 120.0, "2026-01-20", DAY[3]), target("A", 100.0, "2026-01-21", DAY[4])]
    got = targets.price_target_history(spark.createDataFrame(rows + rows[:1], schemas.RAW_PRICE_TARGETS)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.target_median) for r in got] == [
        (DAY[0], DAY[3], 100.0), (DAY[3], DAY[4], 120.0), (DAY[4], None, 100.0)]
    assert [r.median_change_percent for r in got] == [None, 20.0, pytest.approx(-100 / 6)]


def test_a_late_trade_replaces_an_alert_after_a_restart(spark, scratch):
    known = [target("A", 100.0, "2026-01-10", DAY[1])]

    def run(*trades):
        spark.createDataFrame(list(trades), schemas.RAW_TRADES).write.mode("append").parquet(f"{scratch}/raw")
        marts.start_target_alerts(spark, f"{scratch}/raw", lambda: spark.createDataFrame(known, schemas.RAW_PRICE_TARGETS),
                                  f"{scratch}/alerts", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        return [(r.symbol, r.target_median, r.reached_price) for r in marts.read_target_alerts(spark, f"{scratch}/alerts").collect()]

    # Before the first target nothing can reach it.
    assert run(trade("a", "A", 500.0, 1000, DAY[0]), trade("b", "A", 99.0, 4000, DAY[2]), trade("c", "B", 5.0, 1, DAY[2])) == []
    assert run(trade("d", "A", 101.0, 5000, DAY[2])) == [("A", 100.0, 101.0)]
    assert run(trade("e", "A", 150.0, 6000, DAY[3])) == [("A", 100.0, 101.0)]
    known.append(target("A", 90.0, "2026-01-30", DAY[4]))  # lands while the stream is down
    assert run(trade("f", "A", 95.0, 3000, DAY[5])) == [("A", 90.0, 95.0)]


def test_advice_changes_and_their_outcome(spark):
    raw = [trade(f"t{i}", "A", price, i, DAY[i]) for i, price in enumerate([100.0, 100.0, 50.0])] + [trade("n", "B", 1.0, 5, DAY[8])]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (raw, schemas.RAW_TRADES), ([target("A", 200.0, "2026-01-10", DAY[0])], schemas.RAW_PRICE_TARGETS),
        ([("A", "2026-02-01", 0, 6, 4, 0, 0, DAY[1])], schemas.RAW_RECOMMENDATIONS))]
    got = {(r.build_date.day, r.symbol): (r.is_new, r.changed_fields) for r in history.advisor_change_log(*tables).collect()}
    assert got == {(3, "A"): (False, ["buy", "hold", "total_analyst_ratings", "consensus_rating"]),
                   (4, "A"): (False, ["current_price", "upside_potential_percent", "estimated_gain_3m_percent"]),
                   (10, "B"): (True, [])}
    outcome = history.advisor_backtest(history.daily_advisor_history(*tables)).collect()
    assert sorted(tuple(r) for r in outcome) == [("Buy", 1, 1, 25.0, -50.0, 0.0), ("Hold", 1, 1, 25.0, -50.0, 0.0)]

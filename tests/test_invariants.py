"""Invariants: results do not depend on partitioning or input order, staged
daily loads rebuild the full fact, and generated odd frames decode exactly as
a plain-Python reading of the rules."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickvault import jobs, schemas
from tickvault.operators import models
from tickvault.plans import storage


def _rows(df, cols):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                   for r in df.select(*cols).collect())


def test_staged_daily_loads_rebuild_the_full_fact(spark, sf001, scratch):
    from tickvault.plans import incremental
    t = jobs.Tables(spark, sf001)
    stg = models.stg_trades(t.raw_trades)
    report = incremental.replay_daily_loads(spark, stg, f"{scratch}/fct")
    fact = storage.read_appendable(spark, f"{scratch}/fct", schemas.FCT_TRADES)
    cols = ["trade_key", "symbol", "price", "volume", "trade_timestamp", "ingested_at"]
    assert _rows(fact, cols) == _rows(models.fct_trades(stg), cols)
    last = report.orderBy(F.col("load_date").desc()).first()
    assert last.fact_rows == t.raw_trades.count()


def _odd_value(rnd):
    # Made-up wire values for the test, including deliberately malformed ones.
    return rnd.choice([1, 0, -2, 2.5, 1e308, "3.25", "x", "", " 4 ", None, True, [1], {"a": 1},
                       "NaN", "1e3", 1769990473737, "1769990473737.9", -0.0])


def _odd_frame(rnd):
    kind = rnd.random()
    if kind < 0.05:
        return rnd.choice(["", "NOT_JSON", "[1,2]", "null", '{"type":"trade"', '"trade"'])
    if kind < 0.1:
        return json.dumps({"type": rnd.choice(["ping", "TRADE", "error", 1]), "data": []})
    data = []
    for _ in range(rnd.randint(0, 6)):
        if rnd.random() < 0.1:
            data.append(rnd.choice([42, None, "trade", [1, 2]]))
            continue
        e = {}
        for k in "spvtc":
            if rnd.random() < 0.85:
                if k == "s":
                    e[k] = rnd.choice(["ZNTQ", " ZNTQ", "", "KALDEX:BTCUSD", 7, None])
                elif k == "c":
                    e[k] = rnd.choice([[], ["1", None], [1, 12], "T", None, ["X"]])
                else:
                    e[k] = _odd_value(rnd)
        if rnd.random() < 0.1:
            e["x"] = "extra"
        data.append(e)
    frame = {"type": "trade", "data": data}
    if rnd.random() < 0.05:
        frame["data"] = rnd.choice([{}, "x", None])
    return json.dumps(frame)


def _odd_number(rnd):
    # Made-up analyst field values for the test, including malformed ones.
    return rnd.choice([12, 12.0, 12.5, "12", " 7 ", "12.0", "-3", "x", "", None, True, 0, 0.0,
                       "0", [1], {"a": 1}, 3.75, "2.5e1"])


def _odd_response(rnd, i):
    endpoint = rnd.choice(["price-target", "recommendation", "other"])
    status = rnd.choice([200, 200, 200, 429, 404])
    symbol = rnd.choice(["AAPL", "KALDEX:BTCUSD", "msft"])
    if rnd.random() < 0.08:
        return (i, symbol, endpoint, status, rnd.choice([None, "", "NOT_JSON", "{}", "[]", "42"]))
    if endpoint == "price-target":
        body = {}
        for k in ("symbol", "targetHigh", "targetLow", "targetMean", "targetMedian",
                  "numberOfAnalyst", "lastUpdated"):
            if rnd.random() < 0.9:
                if k == "symbol":
                    body[k] = rnd.choice([symbol, symbol.lower(), None, 5])
                elif k == "lastUpdated":
                    body[k] = rnd.choice(["2026-01-02", "2026-01-02 10:00:00", None, 20260102])
                else:
                    body[k] = _odd_number(rnd)
        return (i, symbol, endpoint, status, json.dumps(body))
    rows = []
    for _ in range(rnd.randint(0, 5)):
        if rnd.random() < 0.05:
            rows.append(rnd.choice([1, None, "x"]))
            continue
        e = {}
        for k in ("symbol", "period", "strongBuy", "buy", "hold", "sell", "strongSell"):
            if rnd.random() < 0.93:
                e[k] = (rnd.choice([symbol, None]) if k == "symbol"
                        else rnd.choice(["2026-02-01", "2026-01-01"]) if k == "period"
                        else _odd_number(rnd))
        rows.append(e)
    return (i, symbol, endpoint, status, json.dumps(rows))

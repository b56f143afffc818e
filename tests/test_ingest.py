"""Frame and analyst-response decoding: fixed cases and a brute-force check
against a plain-Python reading of the same rules over whole landed tables."""

import decimal
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickvault import jobs, schemas

T0 = 1710000000000


def _frames(spark, values):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)],
                                 schemas.TRADE_FRAMES)


# -- plain-Python reading of the ingest rules, used as a brute-force check

def _py_number(x):
    if isinstance(x, bool) or not isinstance(x, (int, float, str)):
        return None
    try:
        v = float(x)
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def _py_time(x):
    if isinstance(x, bool) or not isinstance(x, (int, float, str)):
        return None
    try:
        d = decimal.Decimal(str(x).strip())
    except decimal.InvalidOperation:
        return None
    if d == 0 or not d.is_finite():
        return None
    ms = int(d)
    # The trade time column is a 64-bit integer; larger values cannot be stored.
    return ms if -2**63 <= ms < 2**63 else None


def py_ticks(value):
    try:
        msg = json.loads(value)
    except (json.JSONDecodeError, TypeError):
        return []
    if not isinstance(msg, dict) or msg.get("type") != "trade" or not isinstance(msg.get("data"), list):
        return []
    out = []
    for e in msg["data"]:
        if not isinstance(e, dict):
            continue
        s, p, v, t = e.get("s"), _py_number(e.get("p")), _py_number(e.get("v")), _py_time(e.get("t"))
        if not isinstance(s, str) or s == "" or p is None or v is None or t is None:
            continue
        c = e.get("c")
        conds = tuple(str(x) for x in c if x is not None) if isinstance(c, list) else ()
        out.append((s, p, v, t, conds))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_python_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    frames = spark.read.parquet(f"{d}/trade_frames.parquet").select("frame_id", "value").collect()
    want = Counter(t for f in frames for t in py_ticks(f.value))
    got = Counter((r.symbol, r.price, r.volume, r.timestamp, tuple(r.conditions))
                  for r in jobs.trade_ingest_backfill(spark, d).collect())
    assert got == want
    yields = {r.frame_id: r for r in jobs.trade_frame_yield(spark, d).collect()}
    assert sum(r.accepted for r in yields.values()) == sum(want.values())
    for f in frames:
        assert yields[f.frame_id].accepted == len(py_ticks(f.value))


def _py_target(status, endpoint, symbol, body):
    if endpoint != "price-target" or status != 200 or ":" in symbol or body is None:
        return None
    try:
        j = json.loads(body)
    except json.JSONDecodeError:
        return None
    if not isinstance(j, dict):
        return None
    mean = _py_number(j.get("targetMean")) if "targetMean" in j else None
    nums = [_py_number(j.get(k)) if k in j else None for k in ("targetHigh", "targetLow", "targetMedian")]
    n = j.get("numberOfAnalyst")
    n_ok = isinstance(n, (int, float)) and not isinstance(n, bool) and float(n) == int(n)
    upd = j.get("lastUpdated", 0)
    if (not mean or any(x is None for x in nums) or not n_ok or "symbol" not in j
            or "lastUpdated" not in j or not (upd is None or isinstance(upd, str))):
        return None
    return (str(j["symbol"]), nums[0], nums[1], mean, nums[2], int(n),
            "None" if upd is None else upd)


def _py_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return int(x) if float(x) == int(x) else None
    if isinstance(x, str) and x.strip().lstrip("+-").isdigit():
        return int(x)
    return None


def _py_recs(status, endpoint, symbol, body):
    if endpoint != "recommendation" or status != 200 or ":" in symbol or body is None:
        return []
    try:
        j = json.loads(body)
    except json.JSONDecodeError:
        return []
    if not isinstance(j, list) or not j:
        return []
    out = []
    keys = ("strongBuy", "buy", "hold", "sell", "strongSell")
    for e in j[:3]:
        if not isinstance(e, dict) or any(k not in e for k in ("symbol", "period", *keys)):
            return []
        counts = [_py_int(e[k]) for k in keys]
        if any(c is None for c in counts):
            return []
        out.append((str(e["symbol"]), str(e["period"]), *counts))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analyst_ingest_matches_python_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    resp = spark.read.parquet(f"{d}/analyst_responses.parquet").collect()
    want_t = Counter(t for r in resp
                     if (t := _py_target(r.status, r.endpoint, r.symbol, r.body)) is not None)
    want_r = Counter(x for r in resp for x in _py_recs(r.status, r.endpoint, r.symbol, r.body))
    got_t = Counter(tuple(r)[:7] for r in jobs.price_target_ingest(spark, d).collect())
    got_r = Counter(tuple(r)[:7] for r in jobs.recommendation_ingest(spark, d).collect())
    assert got_t == want_t
    assert got_r == want_r
    report = jobs.analyst_ingest(spark, d)
    totals = {r.endpoint: r.n for r in report.groupBy("endpoint")
              .agg(F.sum("rows_written").alias("n")).collect()}
    assert totals.get("price-target", 0) == sum(want_t.values())
    assert totals.get("recommendation", 0) == sum(want_r.values())
    assert report.count() == len(resp)


def py_rejects(frame_id, value):
    """Reject rows a plain-Python reading of the rules gives for one frame."""
    try:
        msg = json.loads(value)
    except (json.JSONDecodeError, TypeError):
        return [(frame_id, None, "unparsable")]
    if not isinstance(msg, dict):
        return [(frame_id, None, "unparsable")]
    if msg.get("type") != "trade":
        return [(frame_id, None, "not_trade")]
    data = msg.get("data")
    if not isinstance(data, list) or not data:
        return [(frame_id, None, "no_data")]
    out = []
    for i, e in enumerate(data):
        if not isinstance(e, dict):
            reason = "not_object"
        elif not isinstance(e.get("s"), str) or e.get("s") == "":
            reason = "symbol"
        elif _py_number(e.get("p")) is None:
            reason = "price"
        elif _py_number(e.get("v")) is None:
            reason = "volume"
        elif _py_time(e.get("t")) is None:
            reason = "time"
        else:
            continue
        out.append((frame_id, i, reason))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_match_python_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    frames = spark.read.parquet(f"{d}/trade_frames.parquet").select("frame_id", "value").collect()
    want = Counter(r for f in frames for r in py_rejects(f.frame_id, f.value))
    got = Counter(tuple(r) for r in jobs.trade_frame_rejects(spark, d).collect())
    assert got == want


def test_watchlist_matches_python_reading(spark, sf001):
    entries = {"ZNTQ", "KALDEX:BTCUSD", "GCZU"}
    frames = spark.read.parquet(f"{sf001}/trade_frames.parquet").select("value").collect()
    want = Counter(t for f in frames for t in py_ticks(f.value) if t[0] in entries)
    got = Counter((r.symbol, r.price, r.volume, r.timestamp, tuple(r.conditions))
                  for r in jobs.watchlist_trade_ingest(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_written_per_response(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    resp = spark.read.parquet(f"{d}/analyst_responses.parquet").collect()
    want = {r.response_id: (1 if _py_target(r.status, r.endpoint, r.symbol, r.body) else 0)
            if r.endpoint == "price-target"
            else len(_py_recs(r.status, r.endpoint, r.symbol, r.body)) for r in resp}
    got = {r.response_id: r.rows_written for r in jobs.analyst_ingest(spark, d).collect()}
    assert got == want


def test_preview_rows_come_from_the_table(spark, sf001):
    preview = jobs.raw_trades_preview(spark, sf001)
    rows = preview.collect()
    assert len(rows) == 10
    table = spark.read.schema(schemas.RAW_TRADES).parquet(f"{sf001}/raw_trades.parquet")
    matched = table.join(preview.select("trade_id", "ingested_at").distinct(),
                         ["trade_id", "ingested_at"], "left_semi").count()
    assert matched >= len({(r.trade_id, r.ingested_at) for r in rows})

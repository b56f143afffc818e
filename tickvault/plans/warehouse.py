"""The daily warehouse build as one Spark job.

Order: asset dimension, staging views, incremental fact, then the two marts.
Each model's declared checks run right after it is built.  A model whose
upstream model failed a check is not built (its checks report "skipped"), and
a replaced table becomes visible only after its own checks pass.

Dependencies: fct_trades <- stg_trades; mart_ohlcv <- fct_trades, dim_assets;
mart_investment_advisor <- stg_trades, dim_assets; dim_assets <- nothing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.operators import advisor as adv
from tickvault.operators import bars, models
from tickvault.operators.quality import DECLARED_CHECKS, model_checks
from tickvault.plans import incremental, restatement, storage

UPSTREAM = {
    "stg_trades": [],
    "dim_assets": [],
    "fct_trades": ["stg_trades"],
    "mart_ohlcv": ["fct_trades", "dim_assets"],
    "mart_investment_advisor": ["stg_trades", "dim_assets"],
}
REPORT_SCHEMA = "model string, column_name string, check string, status string, failures bigint"


class CheckFailed(Exception):
    pass


@dataclass
class RefreshResult:
    rows: list[tuple] = field(default_factory=list)
    failed: set[str] = field(default_factory=set)
    skipped: set[str] = field(default_factory=set)
    published: dict[str, str] = field(default_factory=dict)


def _run_checks(model: str, df: DataFrame) -> list[tuple[str, str, str, int]]:
    unique, not_null = DECLARED_CHECKS[model]
    return [tuple(r) for r in model_checks(model, df, unique, not_null).collect()]


def _order_rows(rows: list[tuple]) -> list[tuple]:
    order = []
    for model in DECLARED_CHECKS:
        unique, not_null = DECLARED_CHECKS[model]
        order += [(model, c, "unique") for c in unique] + [(model, c, "not_null") for c in not_null]
    pos = {k: i for i, k in enumerate(order)}
    return sorted(rows, key=lambda r: pos[(r[0], r[1], r[2])])


def refresh_bars(spark: SparkSession, bar_table: str, fact_path: str, assets: DataFrame, check=None) -> str:
    """Bring the published bars up to date with the fact loads made since they were built.

    The first build, and one after a full load of the fact, builds them all anew."""
    fact = storage.read_appendable(spark, fact_path, schemas.FCT_TRADES)
    built = storage.published_stamp(spark, bar_table)
    if built is None or storage.last_full_load(spark, fact_path) > built:
        return restatement.publish_bars(spark, bars.mart_ohlcv(fact, assets), bar_table, check)
    new = storage.read_appendable(spark, fact_path, schemas.FCT_TRADES, since=built)
    return restatement.update_bars(spark, bar_table, fact, new, assets, check)


def warehouse_refresh(spark: SparkSession, raw_trades: DataFrame, raw_price_targets: DataFrame,
                      raw_recommendations: DataFrame, asset_list: DataFrame,
                      out_root: str) -> RefreshResult:
    """Build, check and publish every model under ``out_root``."""
    result = RefreshResult()

    def blocked(model: str) -> bool:
        return any(up in result.failed or up in result.skipped for up in UPSTREAM[model])

    def record(model: str, checks: list[tuple]) -> bool:
        ok = True
        for m, col, check, failures in checks:
            status = "pass" if failures == 0 else "fail"
            ok = ok and failures == 0
            result.rows.append((m, col, check, status, int(failures)))
        if not ok:
            result.failed.add(model)
        return ok

    def skip(model: str) -> None:
        result.skipped.add(model)
        unique, not_null = DECLARED_CHECKS[model]
        result.rows += [(model, c, "unique", "skipped", None) for c in unique]
        result.rows += [(model, c, "not_null", "skipped", None) for c in not_null]

    def publish_checked(model: str, publish) -> None:
        """``publish`` gets the table's folder and a check that stops it from replacing the table."""
        def gate(written: DataFrame) -> None:
            if not record(model, _run_checks(model, written)):
                raise CheckFailed(model)
        try:
            result.published[model] = publish(f"{out_root}/{model}", gate)
        except CheckFailed:
            pass

    # Asset dimension: replaced, published only when its checks pass.
    dim = models.dim_assets(asset_list)
    publish_checked("dim_assets", lambda root, gate: storage.publish_table(spark, dim, root, check=gate))

    # Staging views, queryable in SQL; checked before anything built on them.
    stg = models.stg_trades(raw_trades)
    storage.materialize_view(stg, "stg_trades")
    storage.materialize_view(models.stg_price_targets(raw_price_targets), "stg_price_targets")
    storage.materialize_view(models.stg_recommendations(raw_recommendations),
                             "stg_recommendations")
    record("stg_trades", _run_checks("stg_trades", stg))

    # Trade fact: incremental append of newly landed trades.
    if blocked("fct_trades"):
        skip("fct_trades")
    else:
        fact_path = f"{out_root}/fct_trades"
        # Each refresh appends its own load; earlier loads are never replaced.
        load_id = f"refresh-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        incremental.load_incremental(spark, stg, fact_path, load_id, safe=True)
        fact = storage.read_appendable(spark, fact_path, schemas.FCT_TRADES)
        record("fct_trades", _run_checks("fct_trades", fact))

    dim_pub = (storage.read_published(spark, f"{out_root}/dim_assets")
               if "dim_assets" in result.published else dim)

    if blocked("mart_ohlcv"):
        skip("mart_ohlcv")
    else:
        publish_checked("mart_ohlcv", lambda root, gate: refresh_bars(spark, root, f"{out_root}/fct_trades", dim_pub, gate))

    if blocked("mart_investment_advisor"):
        skip("mart_investment_advisor")
    else:
        advice = adv.mart_investment_advisor(raw_trades, dim_pub, models.stg_price_targets(raw_price_targets),
                                             models.stg_recommendations(raw_recommendations))
        publish_checked("mart_investment_advisor",
                        lambda root, gate: storage.publish_table(spark, advice, root, ["symbol"], gate))

    result.rows = _order_rows(result.rows)
    return result


def refresh_report(spark: SparkSession, result: RefreshResult) -> DataFrame:
    return spark.createDataFrame(result.rows, REPORT_SCHEMA)


def _refresh_sql() -> str:
    from tickvault.operators.quality import declared_checks_sql
    return f"""
WITH c AS (SELECT * FROM ({declared_checks_sql()}) x(model, column_name, "check", failures)),
failed AS (SELECT DISTINCT model FROM c WHERE failures > 0),
skip AS (
  SELECT 'fct_trades' AS model WHERE 'stg_trades' IN (SELECT model FROM failed)
  UNION ALL SELECT 'mart_investment_advisor'
  WHERE 'stg_trades' IN (SELECT model FROM failed) OR 'dim_assets' IN (SELECT model FROM failed)
  UNION ALL SELECT 'mart_ohlcv'
  WHERE 'stg_trades' IN (SELECT model FROM failed) OR 'dim_assets' IN (SELECT model FROM failed)
     OR 'fct_trades' IN (SELECT model FROM failed))
SELECT model, column_name, "check",
       CASE WHEN model IN (SELECT model FROM skip) THEN 'skipped'
            WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN model IN (SELECT model FROM skip) THEN NULL ELSE failures END::BIGINT
         AS failures
FROM c"""


# Reference SQL (DuckDB): every declared check with its pass, fail or skipped status.
WAREHOUSE_REFRESH_SQL = _refresh_sql()

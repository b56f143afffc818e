"""Declarative data-quality checks.

``unique`` counts distinct non-null values that occur more than once;
``not_null`` counts rows holding NULL.  Each check is an aggregate, and all
not-null checks of one model share a single pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fifteen declared checks: model -> (unique columns, not-null columns).
DECLARED_CHECKS: dict[str, tuple[list[str], list[str]]] = {
    "stg_trades": (["trade_id"], ["trade_id", "symbol", "price", "volume", "trade_timestamp"]),
    "dim_assets": (["symbol"], ["symbol"]),
    "fct_trades": (["trade_key"], ["trade_key", "symbol"]),
    "mart_ohlcv": ([], ["symbol", "window_start"]),
    "mart_investment_advisor": (["symbol"], ["symbol"]),
}


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column_name, null_rows), from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)")


def model_checks(model: str, df: DataFrame, unique: list[str],
                 not_null: list[str]) -> DataFrame:
    """The checks of one model as (model, column_name, check, failures).

    With one unique column, every check of the model comes from a single pass:
    rows are counted per key (combined map-side, so a hot or null key is one
    partial row per task) together with per-key null counts of the other
    columns, and one roll-up turns those into the failure counts."""
    if len(unique) == 1:
        return _single_pass_checks(model, df, unique[0], not_null)
    parts = []
    for col in unique:
        parts.append(check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                             F.lit("unique").alias("check"), "failures"))
    if not_null:
        parts.append(check_not_null(df, not_null)
                     .select(F.lit(model).alias("model"), "column_name",
                             F.lit("not_null").alias("check"),
                             F.col("null_rows").cast("bigint").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def _single_pass_checks(model: str, df: DataFrame, key: str, not_null: list[str]) -> DataFrame:
    others = [c for c in not_null if c != key]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}")
                                    for c in others])
    # (column_name, check, failure count) for every check of the model.
    checks = [(key, "unique", F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)))]
    if key in not_null:
        checks.append((key, "not_null",
                       F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0))))
    checks += [(c, "not_null", F.sum(f"_null_{c}")) for c in others]
    rolled = per_key.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(f"_{i}")
                           for i, (_, _, v) in enumerate(checks)])
    stacked = ", ".join(f"'{col}', '{check}', `_{i}`" for i, (col, check, _) in enumerate(checks))
    return (rolled.selectExpr(f"stack({len(checks)}, {stacked}) as (column_name, check, failures)")
            .select(F.lit(model).alias("model"), "column_name", "check", "failures"))


def quality_report(models: dict[str, DataFrame],
                   checks: dict[str, tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """All declared checks over the given built models, with ``passed``."""
    checks = checks or DECLARED_CHECKS
    parts = [model_checks(name, models[name], *checks[name]) for name in checks]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("passed", F.col("failures") == 0))


# Reference SQL (DuckDB).
TRADE_ID_UNIQUENESS_SQL = """
SELECT trade_id, count(*)::BIGINT AS occurrences FROM raw_trades
WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1"""

TRADE_NOT_NULL_SQL = """
SELECT 'trade_id' AS column_name, count(*) FILTER (WHERE trade_id IS NULL)::BIGINT AS null_rows
FROM raw_trades
UNION ALL SELECT 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM raw_trades
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM raw_trades
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM raw_trades
UNION ALL SELECT 'trade_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM raw_trades"""


def _unique_sql(model: str, col: str, source: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'unique' AS \"check\", "
            f"(SELECT count(*) FROM (SELECT {col} FROM ({source}) WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1))::BIGINT AS failures")


def _not_null_sql(model: str, col: str, source: str) -> str:
    return (f"SELECT '{model}', '{col}', 'not_null', "
            f"(SELECT count(*) FROM ({source}) WHERE {col} IS NULL)::BIGINT")


def declared_checks_sql() -> str:
    """All fifteen checks over the models built from their reference SQL."""
    from tickvault.operators.bars import MART_OHLCV_SQL
    from tickvault.operators.models import DIM_ASSETS_SQL, FCT_TRADES_SQL, STG_TRADES_SQL
    sources = {"stg_trades": STG_TRADES_SQL, "dim_assets": DIM_ASSETS_SQL,
               "fct_trades": FCT_TRADES_SQL, "mart_ohlcv": MART_OHLCV_SQL,
               }
    parts = []
    for model, (unique, not_null) in DECLARED_CHECKS.items():
        parts += [_unique_sql(model, c, sources[model]) for c in unique]
        parts += [_not_null_sql(model, c, sources[model]) for c in not_null]
    return "\nUNION ALL ".join(parts)


QUALITY_REPORT_SQL = f"""
SELECT model, column_name, "check", failures, failures = 0 AS passed
FROM ({declared_checks_sql()})"""

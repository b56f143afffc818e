"""Join helpers: size-checked broadcast and left joins with default fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension side this library broadcasts on its own authority.  The
# asset list holds a few hundred rows; a million rows of three short strings
# stays well under the executor memory a broadcast hash table may use.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the plain
    DataFrame is returned and the planner (with AQE) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def clean_symbol(symbol: Column | str) -> Column:
    """A symbol in upper case without white space around it, that of any script."""
    return F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""))


def attach_assets(df: DataFrame, assets: DataFrame, fill_defaults: bool = True,
                  max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join on exact ``symbol`` adding ``asset_name`` and ``asset_category``.

    Unlisted symbols get "" for both (the warehouse's join default), or NULL
    with ``fill_defaults=False``.  The asset side must have unique symbols.
    """
    dim = assets.select("symbol", "asset_name", F.col("category").alias("asset_category"))
    out = df.join(sized_broadcast(dim, max_rows), "symbol", "left")
    if fill_defaults:
        out = out.fillna("", subset=["asset_name", "asset_category"])
    return out

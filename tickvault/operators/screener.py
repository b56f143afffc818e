"""The budget screener and the ranked views over the advisor.

The advisor has one row per traded symbol, so its size is bounded by the
number of instruments, not by trade volume.  Top-k views use ``orderBy`` +
``limit`` (a distributed take-ordered: each partition keeps k rows) and number
only those k rows.  Ranking every advisor row uses range partitioning on the
full order, so no single task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.functions import metrics as M
from tickvault.operators.joins import sized_broadcast
from tickvault.session import shared_dir

def gain_order() -> list:
    """Estimated 3-month gain descending, then symbol ascending."""
    return [F.col("estimated_gain_3m_percent").desc(), F.col("symbol").asc()]

SCREENER_COLUMNS = ["rank", "symbol", "current_price", "estimated_gain_3m_percent",
                    "consensus_rating", "shares_to_buy", "expected_profit_3m", "meets_target"]
REQUEST_SCREEN_COLUMNS = ["request_id", "symbol", "rank", "estimated_gain_3m_percent",
                          "shares_to_buy", "expected_profit_3m", "meets_target"]


def _value_cuts(df: DataFrame, value: str, buckets: int) -> list[float]:
    """Approximate quantile cut points of ``value``; only these few numbers
    reach the driver."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(value, probs, 0.001)))


def _bucket_of(value: str, cuts: list[float]):
    """Range number of ``value``: how many cut points lie below it.  Equal
    values always share a range, and ranges follow value order."""
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col(value) > F.lit(float(c)), 1).otherwise(0)
    return bucket


def ranked(df: DataFrame, value: str = "estimated_gain_3m_percent", tiebreak: str = "symbol",
           name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``value`` descending, then ``tiebreak`` ascending.

    Distributed: Spark range-partitions the rows on the full order (sampled
    bounds on both keys, so even a value shared by a third of the rows is split
    across partitions by ``tiebreak``) and sorts within each partition; a row's
    number is its position inside its partition plus the sizes of all earlier
    partitions (one row per partition).  The partitioned rows are checkpointed
    to the shared folder once, so partition numbers cannot change between the
    two uses.  ``value`` must not be null."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    order = [F.col(value).desc(), F.col(tiebreak).asc()]
    part = F.spark_partition_id()
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", part)
              # Ids rise by one within a partition, from partition_index * 2^33.
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(part.cast("long"), 33) + 1)
              .checkpoint())
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))


def _number(df: DataFrame, order, name: str) -> DataFrame:
    """Number an already small DataFrame (at most k rows) by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order=None, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position; a distributed
    take-ordered limit, then numbering of at most k rows."""
    order = order or gain_order()
    return _number(df.orderBy(*order).limit(k), order, name)


def rank_by_estimated_gain(advisor: DataFrame, k: int | None = 10) -> DataFrame:
    """Advisor rows ordered by estimated 3-month gain (ties by symbol)."""
    out = top_k(advisor, k) if k is not None else ranked(advisor)
    return out.select("rank", "symbol", "estimated_gain_3m_percent", "upside_potential_percent",
                      "consensus_rating")


def investment_screener(advisor: DataFrame, budget: float, target_pct: float) -> DataFrame:
    """Every advisor row with shares, expected 3-month profit and pass/fail for
    one budget and target; failing assets are labelled, not removed."""
    b = F.lit(float(budget))
    return (ranked(advisor)
            .withColumn("shares_to_buy", M.shares_to_buy(b, "current_price"))
            .withColumn("expected_profit_3m", M.expected_profit_3m(b, "estimated_gain_3m_percent"))
            .withColumn("meets_target", M.meets_target("estimated_gain_3m_percent",
                                                       F.lit(float(target_pct))))
            .select(*SCREENER_COLUMNS))


def screener_for_requests(requests: DataFrame, advisor: DataFrame) -> DataFrame:
    """Answer every stored request: one row per (request, advisor asset).

    The output is by definition every pairing of a request with an asset.
    The asset side is the ranked advisor (one row per symbol) and is broadcast
    after a size check, so each request partition is screened locally.
    """
    assets = ranked(advisor).select("symbol", "rank", "current_price",
                                    "estimated_gain_3m_percent")
    pairs = requests.select("request_id", "budget", "target_pct").crossJoin(
        sized_broadcast(assets))
    return (pairs
            .withColumn("shares_to_buy", M.shares_to_buy("budget", "current_price"))
            .withColumn("expected_profit_3m",
                        M.expected_profit_3m("budget", "estimated_gain_3m_percent"))
            .withColumn("meets_target", M.meets_target("estimated_gain_3m_percent", "target_pct"))
            .select(*REQUEST_SCREEN_COLUMNS))


def count_at_least(points: DataFrame, value: str, queries: DataFrame, threshold: str,
                   out: str = "count", buckets: int = 64) -> DataFrame:
    """For each query row, how many points have ``value >= threshold``.

    A range count computed without forming (query, point) pairs.  Points and
    queries are merged into one list of values and cut into value ranges at
    approximate quantiles (only the cut points reach the driver).  Within a
    range a running count over the value-descending order counts the points at
    or above each query; the points of all higher ranges are added from a
    per-range total.  Equal values always share a range, and a point sorts
    before a query of the same value, so ties count as passing.
    Returns ``queries`` with the count added as ``out`` (null when the
    threshold is null).
    """
    # Points are counted per distinct value first (combined map-side), so a
    # value shared by many points is one row, not a hot range.
    pts = (points.select(F.col(value).cast("double").alias("_v"))
           .filter(F.col("_v").isNotNull())
           .groupBy("_v").agg(F.count(F.lit(1)).alias("_w"))
           .withColumn("_kind", F.lit(0)))
    thresholds = (queries.select(F.col(threshold).cast("double").alias("_v"))
                  .filter(F.col("_v").isNotNull()).distinct()
                  .withColumn("_w", F.lit(0).cast("long")).withColumn("_kind", F.lit(1)))
    events = pts.unionByName(thresholds)
    cuts = _value_cuts(events, "_v", buckets)
    events = events.withColumn("_bucket", _bucket_of("_v", cuts))
    # Points per range, for every range holding a point or a threshold.
    per_bucket = events.groupBy("_bucket").agg(F.sum("_w").alias("_n"))
    # Points in strictly higher ranges; one row per range, at most ``buckets`` rows.
    higher = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy(F.col("_bucket").desc())
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_above"))
    within = Window.partitionBy("_bucket").orderBy(F.col("_v").desc(), F.col("_kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = events.withColumn("_local", F.sum("_w").over(within)) \
        .filter(F.col("_kind") == 1)
    counted = (local.join(F.broadcast(higher), "_bucket", "left")
               .select(F.col("_v").alias("_t"),
                       (F.col("_local") + F.coalesce("_above", F.lit(0))).cast("bigint")
                       .alias(out)))
    keyed = queries.withColumn("_t", F.col(threshold).cast("double"))
    return keyed.join(sized_broadcast(counted), "_t", "left").drop("_t")


def best_asset_per_request(requests: DataFrame, advisor: DataFrame) -> DataFrame:
    """Per request: how many assets meet its target and what the top asset earns.

    No request-asset pairs are formed: passing assets come from a range count
    (``count_at_least``) and the top asset is the advisor's single first row.
    Requests get no rows when the advisor is empty.
    """
    top = top_k(advisor, 1).select("symbol", "current_price", "estimated_gain_3m_percent").first()
    spark = requests.sparkSession
    if top is None:
        return spark.createDataFrame([], "request_id long, passing_assets long, top_symbol string, "
                                         "top_expected_profit_3m double, top_shares_to_buy double")
    counted = count_at_least(advisor, "estimated_gain_3m_percent",
                             requests.select("request_id", "budget", "target_pct"), "target_pct",
                             "passing_assets")
    # The top asset is one row, read once; it reaches every request as literals.
    top_price = F.lit(top["current_price"]).cast("double")
    top_gain = F.lit(top["estimated_gain_3m_percent"]).cast("double")
    return (counted
            .select("request_id", "passing_assets",
                    F.lit(top["symbol"]).cast("string").alias("top_symbol"),
                    M.expected_profit_3m("budget", top_gain).alias("top_expected_profit_3m"),
                    M.shares_to_buy("budget", top_price).alias("top_shares_to_buy")))


# Reference SQL (DuckDB).
def _ranked_advisor_sql() -> str:
    from tickvault.operators.advisor import MART_INVESTMENT_ADVISOR_SQL
    return f"""
SELECT *, row_number() OVER (ORDER BY estimated_gain_3m_percent DESC, symbol ASC)::INTEGER
         AS rank
FROM ({MART_INVESTMENT_ADVISOR_SQL})"""


INVESTMENT_SCREENER_SQL = f"""
SELECT rank, symbol, current_price, estimated_gain_3m_percent, consensus_rating,
       CASE WHEN current_price = 0 THEN NULL ELSE 10000.0 / current_price END AS shares_to_buy,
       10000.0 * (estimated_gain_3m_percent / 100.0) AS expected_profit_3m,
       CASE WHEN estimated_gain_3m_percent >= 10.0 THEN '✅ Pass' ELSE '❌ Fail' END
         AS meets_target
FROM ({_ranked_advisor_sql()})"""

RANK_BY_ESTIMATED_GAIN_SQL = f"""
SELECT rank, symbol, estimated_gain_3m_percent, upside_potential_percent, consensus_rating
FROM ({_ranked_advisor_sql()}) WHERE rank <= 10"""

SCREENER_FOR_REQUESTS_SQL = f"""
SELECT r.request_id, a.symbol, a.rank, a.estimated_gain_3m_percent,
       CASE WHEN a.current_price = 0 THEN NULL ELSE r.budget / a.current_price END
         AS shares_to_buy,
       r.budget * (a.estimated_gain_3m_percent / 100.0) AS expected_profit_3m,
       CASE WHEN r.target_pct IS NULL THEN NULL
            WHEN a.estimated_gain_3m_percent >= r.target_pct THEN '✅ Pass'
            ELSE '❌ Fail' END AS meets_target
FROM screener_requests r, ({_ranked_advisor_sql()}) a"""

BEST_ASSET_PER_REQUEST_SQL = f"""
WITH a AS ({_ranked_advisor_sql()}),
top AS (SELECT * FROM a WHERE rank = 1)
SELECT r.request_id,
       CASE WHEN r.target_pct IS NULL THEN NULL ELSE
         (SELECT count(*) FROM a WHERE a.estimated_gain_3m_percent >= r.target_pct) END::BIGINT
         AS passing_assets,
       top.symbol AS top_symbol,
       r.budget * (top.estimated_gain_3m_percent / 100.0) AS top_expected_profit_3m,
       CASE WHEN top.current_price = 0 THEN NULL ELSE r.budget / top.current_price END
         AS top_shares_to_buy
FROM screener_requests r, top"""

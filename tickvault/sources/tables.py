"""Batch readers for the landed tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Readers always pass the declared schema, so Parquet column pruning and
predicate pushdown apply and a drifted file cannot change a type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.plans import storage
from tickvault.session import pin_session


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def raw_table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared columns only, also where an
    ingest wrote it load by load."""
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.TABLES)}")
    pin_session(spark)
    return storage.read_raw(spark, table_path(root, name), schemas.TABLES[name])


def seed_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the asset list from a header CSV with an all-text declared schema.

    Values are kept exactly: blanks around a name are not trimmed."""
    return (spark.read.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true")
            .schema(schemas.ASSET_LIST).csv(path))


# Most partitions a small landed input is spread over: such an input is below
# one file split (128 MB by default), so more tasks would only add overhead.
SPREAD_MAX_PARTITIONS = 64


def spread(df: DataFrame, max_partitions: int = SPREAD_MAX_PARTITIONS) -> DataFrame:
    """Spread a landed input over the cores when it arrives in fewer partitions
    than that (one small file), before row-local parsing work.  Inputs already
    split into enough partitions are left alone, so a large many-file input is
    never shuffled."""
    target = min(df.sparkSession.sparkContext.defaultParallelism, max_partitions)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class Tables:
    """Lazy access to the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        pin_session(spark)

    @property
    def raw_trades(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "raw_trades")

    @property
    def raw_price_targets(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "raw_price_targets")

    @property
    def raw_recommendations(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "raw_recommendations")

    @property
    def trade_frames(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "trade_frames")

    @property
    def analyst_responses(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "analyst_responses")

    @property
    def asset_list(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "asset_list")

    @property
    def screener_requests(self) -> DataFrame:
        return raw_table_scan(self.spark, self.root, "screener_requests")

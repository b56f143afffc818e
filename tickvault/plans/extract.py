"""The dashboard's data as CSV files, which load without a database connection.

An extract is one folder with a folder of files for each table.  It becomes the current
one when all its tables are complete, so that a reader never mixes two extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.plans import storage

#: Values come back as they were: quotes are doubled inside quotes, blanks around a text stay, and "" differs from null.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One table of an extract; texts may hold line breaks.

    An empty field is null and a quoted one the empty text.  Spark tells them apart only where null is read as some
    text that differs from the empty one."""
    return spark.read.schema(schema).options(**CSV | {"emptyValue": "", "nullValue": "\0"}, multiLine=True).csv(path)


def publish_extract(spark: SparkSession, candles: DataFrame, advice: DataFrame, root: str) -> DataFrame:
    """Write the candles, each symbol's totals and the advisor below ``root``; returns the candles, read back.

    The totals are sums over the written candles, which hold every trade."""
    with storage.new_version(spark, root) as version:
        candles.write.options(**CSV).csv(f"{version}/price_candles")
        written = read_csv(spark, f"{version}/price_candles", candles.schema)
        totals = written.groupBy("symbol").agg(F.sum("volume").alias("total_volume"), F.sum("trade_count").alias("trade_count"))
        totals.write.options(**CSV).csv(f"{version}/asset_kpi_totals")
        advice.write.options(**CSV).csv(f"{version}/mart_investment_advisor")
    return written

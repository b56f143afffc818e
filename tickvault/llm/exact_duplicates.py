"""Groups of documents with the same text, whatever share of the corpus one text holds.

1. Each task reduces its own copies of a text to one row.
2. Those rows meet in salted groups of a digest, so that no task sees all copies of a
   frequent text.
3. The winners of the salted groups are combined over the whole corpus.

Texts are compared in full at each of these steps; the digest only deals them out and
leads every document back to its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import read_table
from tickvault.session import shared_dir

#: Groups with at least this share of all documents are joined by broadcast; there are at most 1 / ``HOT`` of them.
HOT = 1 / 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest=text_digest) -> DataFrame:
    """The group of each document: all documents with the same text.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  Null counts as
    an empty text, and texts differ as soon as one byte does.  Of each group the row with
    the largest ``doc_id`` stays.  Rows without a ``doc_id`` are left out; a row that repeats
    the id and text of the one that stays is marked as kept too.

    Returns a row for each of ``docs``: ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``digest``.  Should texts share a ``digest``, they still form
    groups of their own.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    docs = (docs.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("digest", digest(F.col("text"))))
    # With n tasks there are about √n salts, each of which gathers the rows of some 2√n tasks.
    local = docs.select("digest", "text", F.floor(F.sqrt(F.spark_partition_id())).alias("salt"),
                        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    salted = _combined(local, "digest", "salt", "text")
    groups = _combined(salted, "digest", "text").drop("text").checkpoint()

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if not shared.isEmpty():  # different texts with one digest: their documents are led back by the texts themselves
        unlike = docs.join(shared, "digest")
        named = groups.join(shared, "digest").join(unlike.withColumnRenamed("doc_id", "keep_id").distinct(), ["digest", "keep_id"])
        rest = _led_back(docs.join(shared, "digest", "left_anti"), groups.join(shared, "digest", "left_anti"))
        return rest.unionByName(_result(unlike.join(named, ["digest", "text"])))
    return _led_back(docs, groups)


def _led_back(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Join documents with their groups by digest; those of large groups never meet in one task."""
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") >= max(2.0, HOT * total)
    hot = groups.where(large).select("digest", F.struct("keep_id", "group_size").alias("hot"))
    found = docs.select("doc_id", "digest").join(F.broadcast(hot), "digest", "left")
    # Documents of large groups have their result; a key of their own spreads them.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    others = groups.where(~large).select(F.col("digest").alias("key"), "keep_id", "group_size")
    joined = found.withColumn("key", key).join(others, "key", "left")
    return _result(joined.select("doc_id", "digest", *(F.coalesce(f"hot.{x}", x).alias(x) for x in ("keep_id", "group_size"))))


def _result(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


#: Reference SQL (DuckDB).
DUPLICATE_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

"""Exact search for the vectors with the largest inner products.

Vectors are lifted onto a sphere by one more component, which turns the largest
inner product into the smallest distance.  Each vector is filed under its nearest
pivot and its distance from there, in rings.  A query first scores the ring that it
lies in; the triangle inequality then tells which other rings can still hold a
better vector, and only those are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.arrays import by_slot, read_table, shuffle_slots
from tickvault.session import shared_dir

#: Vectors among which pivots are chosen, pivots, and rings around each.
SAMPLE, PIVOTS, RINGS = 2048, 16, 8
#: Vectors or queries in one row of the index.
BLOCK = 2048
#: Largest sum of products that a double holds exactly.
EXACT = 2.0 ** 53

_SCORES = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, dimension: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose components are all finite, and those scaled to whole numbers; missing ones are zero."""
    rows, vectors = [], []
    for i, value in enumerate(column):
        if value.is_valid and len(value.values):
            x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                rows.append(i)
                vectors.append(np.pad(x, (0, dimension - len(x))))
    return np.array(rows, np.int64), np.floor(scale * np.array(vectors).reshape(len(vectors), dimension))


def _lift(vectors: np.ndarray, square: float) -> np.ndarray:
    return np.c_[vectors, np.sqrt(np.maximum(0, square - (vectors ** 2).sum(1)))]


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T))


def _squares(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = max((len(x.values) for x in batch.column(1) if x.is_valid), default=0)
        _, vectors = _matrix(batch.column(1), size, scale)
        yield pa.record_batch([pa.array([size]), pa.array([float((vectors ** 2).sum(1).max(initial=0))])], ["size", "square"])


class Rings:
    """Pivots on the sphere; ring ``r`` of pivot ``p`` has the number ``p * RINGS + r``."""

    def __init__(self, sample: np.ndarray, square: float) -> None:
        self.square, self.pivots = square, np.zeros((0, sample.shape[1] + 1))
        lifted = _lift(sample, square)
        nearest = np.full(len(lifted), np.inf)
        while len(self.pivots) < PIVOTS and len(lifted) and nearest.max() > 0:  # each next pivot lies farthest from the others
            pivot = lifted[[int(nearest.argmax())]]
            self.pivots = np.r_[self.pivots, pivot]
            nearest = np.minimum(nearest, _distances(lifted, pivot)[:, 0])
        owner = _distances(lifted, self.pivots)
        radius = owner.min(1, initial=np.inf)
        parts = [radius[owner.argmin(1) == p] if len(owner) else radius for p in range(len(self.pivots))]
        inner = [np.quantile(x, np.arange(1, RINGS) / RINGS) if len(x) else np.zeros(RINGS - 1) for x in parts]
        self.borders = np.array(inner).reshape(-1, RINGS - 1)
        self.slack = 1e-6 * (1 + np.sqrt(square))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        away = _distances(_lift(vectors, self.square), self.pivots)
        pivot = away.argmin(1)
        ring = (away[np.arange(len(pivot)), pivot][:, None] >= self.borders[pivot]).sum(1)
        return pivot * RINGS + ring

    def least_distance(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring, how near a vector of the ring can be."""
        away = _distances(np.c_[queries, np.zeros(len(queries))], self.pivots)[:, :, None]
        low = np.pad(self.borders, ((0, 0), (1, 0)))
        high = np.pad(self.borders, ((0, 0), (0, 1)), constant_values=np.inf)
        return np.maximum(np.maximum(low - away, away - high), 0).reshape(len(queries), -1) - self.slack


def _rows(rings: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Vectors by ring, a block in each row; ``least`` is the score from which a query still wants vectors."""
    out: list[list] = [[], [], [], []]
    for ring, at in by_slot(rings):
        for i in range(0, len(at), BLOCK):
            own = at[i:i + BLOCK]
            for column, value in zip(out, (ring, ids[own].tobytes(), vectors[own].tobytes(),
                                           least[own].tobytes() if least is not None else None), strict=True):
                column.append(value)
    if out[0]:
        yield pa.record_batch([pa.array(out[0], pa.int64()), *(pa.array(x, pa.binary()) for x in out[1:])],
                              ["ring", "ids", "vectors", "least"])


def _file(batches: Iterator[pa.RecordBatch], rings: Rings, dimension: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = _matrix(batch.column(1), dimension, scale)
        if len(rows):
            yield from _rows(rings.of(vectors), batch.column(0).to_numpy()[rows], vectors)


def _visits(batches: Iterator[pa.RecordBatch], rings: Rings, dimension: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Queries by the rings they must see: the nearest one, or with a known score all that can beat it."""
    for batch in batches:
        rows, queries = _matrix(batch.column(1), dimension, scale)
        if not len(rows):
            continue
        away = rings.least_distance(queries)
        home = away.argmin(1)
        ids = batch.column(0).to_numpy()[rows]
        if batch.num_columns == 2:
            yield from _rows(home, ids, queries, np.full(len(ids), -np.inf))
            continue
        score = np.array([-np.inf if x is None else x for x in batch.column(2).to_pylist()], float)[rows]
        # On the sphere, distance² = query² + radius² - 2 * score.
        reach = np.sqrt(np.maximum(0, (queries ** 2).sum(1) + rings.square - 2 * score))
        wanted = away <= reach[:, None]
        wanted[np.arange(len(home)), home] = False
        query, ring = np.nonzero(wanted)
        yield from _rows(ring, ids[query], queries[query], score[query])


def _score(batches: Iterator[pa.RecordBatch], dimension: int, count: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of each index block for each query that visits it."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            x = np.frombuffer(row["vectors"], np.float64).reshape(-1, dimension)
            q = np.frombuffer(row["queries"], np.float64).reshape(-1, dimension)
            if np.sqrt((x ** 2).sum(1).max() * (q ** 2).sum(1).max()) < EXACT:
                scores = (q @ x.T).astype(np.int64)
            else:  # whole numbers of any size, held at the ends of a long
                wide = np.vectorize(int, otypes=[object])
                scores = np.clip(wide(q) @ wide(x).T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)
            usable = (scores >= np.frombuffer(row["least"], np.float64)[:, None]) & (queries[:, None] != ids)
            query, vector = np.nonzero(usable)
            order = np.lexsort((ids[vector], -scores[query, vector], query))
            query, vector = query[order], vector[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, vector = query[place < count], vector[place < count]
            yield pa.record_batch([pa.array(queries[query]), pa.array(ids[vector]), pa.array(scores[query, vector])],
                                  ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, scale: int = 256) -> DataFrame:
    """For each query, the ``count`` vectors with the largest inner products.

    Both tables have ``vec_id`` and ``embedding`` (array of numbers); other columns are
    ignored.  Components become ``floor(scale * x)``; shorter vectors count as filled up
    with zeros.  Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part.  A vector is no candidate for the query of its
    own id.  Ties go to the smaller ``vec_id``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  The pivots come from a
    sample of ``SAMPLE`` rows and only steer the search; every row is indexed and the
    result is exact.
    """
    shared_dir(vectors.sparkSession)  # checkpoints go there
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
                        .where("vec_id IS NOT NULL") for x in (vectors, queries))
    bounds = vectors.unionByName(queries).mapInArrow(partial(_squares, scale=scale), "size long, square double")
    dimension, square = bounds.agg(F.max("size"), F.max("square")).first()
    dimension = dimension or 1
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = pa.array([x.embedding for x in rows], pa.list_(pa.float64()))
    rings = Rings(_matrix(sample, dimension, scale)[1], square or 0.0)
    if not len(rings.pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    filed = vectors.mapInArrow(partial(_file, rings=rings, dimension=dimension, scale=scale),
                               "ring long, ids binary, vectors binary, least binary").drop("least")
    # Rings grow with the table, so each is dealt out to as many parts as the shuffle has room for.
    parts = max(1, shuffle_slots(spark) // (PIVOTS * RINGS))
    filed = filed.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))

    def scored(asking: DataFrame) -> DataFrame:
        visits = asking.mapInArrow(partial(_visits, rings=rings, dimension=dimension, scale=scale),
                                   "ring long, query_ids binary, queries binary, least binary")
        visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        pairs = filed.join(visits, ["ring", "part"]).select("ids", "vectors", "query_ids", "queries", "least")
        return pairs.mapInArrow(partial(_score, dimension=dimension, count=count), _SCORES)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(scores: DataFrame) -> DataFrame:
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    first = best(scored(queries)).select(*_SCORES.replace(" long", "").split(", ")).checkpoint()
    known = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("score"), F.count("*").alias("n"))
    known = queries.join(known.where(F.col("n") == count).drop("n"), "vec_id", "left")
    return best(first.unionByName(scored(known))).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), count=5)

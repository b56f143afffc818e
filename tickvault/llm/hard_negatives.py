"""Hard negatives for contrastive training: near misses of another label.

The vectors are cut into parts of equal size along label and first component.  Each part
is packed into an R-tree by sort-tile-recursion; the boxes bound every component and the
label, and so the inner product with any anchor.  A queue opens the most promising box
first, and skips boxes outside the wanted labels and scores or below the best found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.arrays import read_table
from tickvault.session import shared_dir

#: Vectors in one part, anchors searched for in it at once, vectors in a leaf, and boxes below an inner one.
PART, ANCHORS, LEAF, FANOUT = 16_384, 8_192, 256, 8
#: Largest sum of products that a double holds exactly.
EXACT = 2.0 ** 53


def tile(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order of rows in which each run of ``leaf`` forms a tile: sorted and cut along one component after the other."""
    def cut(rows: np.ndarray, component: int) -> list[np.ndarray]:
        tiles = -(-len(rows) // leaf)
        if tiles <= 1 or component == vectors.shape[1]:
            return [rows]
        slabs = int(np.ceil(tiles ** (1 / (vectors.shape[1] - component)) - 1e-9))
        size = -(-tiles // slabs) * leaf
        rows = rows[np.argsort(vectors[rows, component], kind="stable")]
        return [x for i in range(0, len(rows), size) for x in cut(rows[i:i + size], component + 1)]
    return np.concatenate(cut(np.arange(len(vectors)), 0))


class Tree:
    """An R-tree over whole-numbered vectors; box 0 is the root and the last ones are the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = tile(np.c_[labels, vectors])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(order), LEAF)
        level = [f.reduceat(x, starts) for x in (self.vectors, self.labels) for f in (np.minimum, np.maximum)]
        levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), FANOUT)
            level = [f.reduceat(x, starts) for x, f in zip(level, (np.minimum, np.maximum) * 2, strict=True)]
            levels.append(level)
        self.low, self.high, self.first_label, self.last_label = (np.concatenate(x) for x in zip(*levels[::-1], strict=True))
        sizes = [len(x[0]) for x in levels[::-1]]
        self.leaves = len(self.low) - sizes[-1]
        first = np.cumsum(sizes)
        self.children = [range(int(first[i] + n * FANOUT), int(min(first[i] + (n + 1) * FANOUT, first[i + 1])))
                         for i, size in enumerate(sizes[:-1]) for n in range(size)]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with the vectors of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        slack = 1e-9 * np.abs(anchors) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        return up @ self.low.T + down @ self.high.T - slack, up @ self.high.T + down @ self.low.T + slack


def _products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    if np.abs(vectors).max(initial=0) * np.abs(anchor).sum() < EXACT:
        return (vectors @ anchor).astype(np.int64)
    wide = np.vectorize(int, otypes=[object])  # whole numbers of any size, held at the ends of a long
    return np.clip(wide(vectors) @ wide(anchor), -2 ** 63, 2 ** 63 - 1).astype(np.int64)


@dataclass
class Search:
    """What an anchor looks for: for each window of scores the ``count`` best vectors of its own or of other labels."""

    anchor_id: int
    label: int
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    count: int

    def run(self, tree: Tree, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[list[tuple[int, int]]]:
        """Score and negated id of the vectors found, for each window."""
        found: list[list[tuple[int, int]]] = [[] for _ in self.low]
        needed = self.low.copy()  # from here on a score still counts
        label_fits = ((tree.first_label <= self.label) & (self.label <= tree.last_label) if self.same_label
                      else (tree.first_label != self.label) | (self.label != tree.last_label))
        queue = [(-most[0], 0)]
        while queue:
            bound, box = heapq.heappop(queue)
            if not label_fits[box] or not ((-bound >= needed) & (least[box] <= self.high)).any():
                continue
            if box < tree.leaves:
                for child in tree.children[box]:
                    heapq.heappush(queue, (-most[child], child))
                continue
            rows = slice((box - tree.leaves) * LEAF, (box - tree.leaves + 1) * LEAF)
            scores, ids = _products(tree.vectors[rows], anchor), tree.ids[rows]
            fits = ((tree.labels[rows] == self.label) == self.same_label) & (ids != self.anchor_id)
            for window, row in zip(*np.nonzero(fits & (scores >= needed[:, None]) & (scores <= self.high[:, None])), strict=True):
                own = found[window]
                (heapq.heappush if len(own) < self.count else heapq.heappushpop)(own, (int(scores[row]), -int(ids[row])))
                if len(own) == self.count:
                    needed[window] = own[0][0]
        return found


def _matrix(column: pa.ChunkedArray, dimension: int, scale: int) -> np.ndarray:
    """Components as whole numbers; shorter vectors are filled up with zeros."""
    rows = [np.pad(x, (0, dimension - len(x))) for x in (np.array(x, float) for x in column.to_pylist())]
    return np.floor(scale * np.array(rows).reshape(-1, dimension))


def _search(anchors: pa.Table, vectors: pa.Table, windows: Callable, count: int, same_label: bool, dimension: int, scale: int) -> pa.Table:
    """The best vectors of one part for each anchor and window."""
    out: list[tuple[int, int, int, int]] = []
    if len(anchors) and len(vectors):
        tree = Tree(vectors.column("vec_id").to_numpy(), vectors.column("label").to_numpy(), _matrix(vectors.column("embedding"), dimension, scale))
        wanted = _matrix(anchors.column("embedding"), dimension, scale)
        least, most = tree.bounds(wanted)
        for i, row in enumerate(anchors.drop_columns("embedding").to_pylist()):
            names, low, high = windows(row)
            search = Search(row["vec_id"], row["label"], same_label, np.array(low, np.int64), np.array(high, np.int64), count)
            for name, found in zip(names, search.run(tree, wanted[i], least[i], most[i]), strict=True):
                out += [(row["vec_id"], name, -negated, score) for score, negated in found]
    columns = list(zip(*out, strict=True)) or [()] * 4
    return pa.table({x: pa.array(y, pa.int64()) for x, y in zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)})


def _all_scores(row: dict) -> tuple[list, list, list]:
    return [0], [-2 ** 63], [2 ** 63 - 1]


def _near_misses(row: dict, least: int, most: int) -> tuple[list, list, list]:
    """For each positive the scores from ``least`` to ``most`` percent of its own."""
    scores = [x["score"] for x in row["positives"]]
    return [x["vec_id"] for x in row["positives"]], [-(-least * x // 100) for x in scores], [most * x // 100 for x in scores]


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels just below it.

    ``vectors`` has ``vec_id``, ``label`` (whole number) and ``embedding`` (array of numbers); other
    columns are ignored.  ``anchors`` is a condition on ``vec_id``.  Components become
    ``floor(scale * x)``, and a score is the inner product with the anchor.  Higher scores
    come first, ties by smaller id.  An anchor's positives are the ``positives`` best other
    vectors of its label.  A negative scores from ``least`` to ``most`` percent of the positive.
    Rows without id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part; shorter vectors count as filled up with zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  The search is exact.
    """
    shared_dir(vectors.sparkSession)  # checkpoints go there
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
              .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    parts = usable.count() // PART + 1
    # Equal labels and components are told apart by id, so no part grows beyond the others.
    filed = (usable.repartitionByRange(parts, "label", F.col("embedding")[0], "vec_id")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    asking = filed.where(anchors).drop("part")
    parts, dimension, count = filed.agg(F.max("part"), F.max(F.size("embedding")), F.count_if(F.expr(anchors))).first()
    blocks = count // ANCHORS + 1
    held = filed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asking: DataFrame, **how) -> DataFrame:
        """Each block of anchors meets each part once."""
        asking = (asking.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) AS int)"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts or 0)))))
        asking = asking.toDF(*asking.columns)  # both sides come from one table; Spark tells their columns apart by this
        return (asking.groupBy("block", "part").cogroup(held.groupBy("block", "part"))
                .applyInArrow(partial(_search, dimension=dimension or 1, scale=scale, **how),
                              "anchor_id long, window long, vec_id long, score long"))

    def best(found: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    same = best(search(asking, windows=_all_scores, count=positives, same_label=True), positives)
    own = same.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")).checkpoint()
    with_own = asking.join(own.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    other = best(search(with_own, windows=partial(_near_misses, least=least, most=most), count=negatives, same_label=False), negatives)
    scores = own.select("anchor_id", F.inline("positives")).toDF("anchor_id", "positive_id", "positive_score")
    return (other.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(scores, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has its label moved on by one."""
    label = F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")
    return hard_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", label), "vec_id % 50 = 0")

"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed longest first, each into the open sequence
that it fills most tightly.  A segment tree over the remaining capacities finds
that sequence in logarithmic time.  Documents are packed in groups of bounded
text size; each group leaves at most a few sequences partly filled, so that
splitting the corpus costs next to nothing.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import read_table
from tickvault.llm.tokens import byte_level_ids

#: Characters of text in one packing group.
GROUP_CHARS = 24_000_000

_PIECES = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences.

    Lengths run from 1 to ``capacity``.  Leaf ``r`` of the tree counts the open
    sequences with ``r`` free places, inner nodes those below them.
    """
    leaves = 1 << int(capacity).bit_length()
    tree = [0] * (2 * leaves)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0

    def add(room: int, by: int) -> None:
        node = leaves + room
        while node:
            tree[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = leaves + need
        while node > 1 and not tree[node]:  # up to the next subtree on the right that has an open sequence
            while node & 1:
                node >>= 1
            node += node > 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            target = free[room].pop()
            add(room, -1)
        else:
            room, target = capacity, count
            count += 1
        sequence[i], offset[i] = target, capacity - room
        if room > need:
            free[room - need].append(target)
            add(room - need, 1)
    return sequence, offset, count


def _pack(table: pa.Table, path: str, capacity: int, end_id: int) -> pa.Table:
    out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "tokens")}
    for batch in table.sort_by("doc_id").to_batches():
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = np.array([*byte_level_ids(path, text.as_py() or ""), end_id], np.uint32)
            first = (len(ids) - 1) % capacity + 1  # the odd remainder comes first
            for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                part = ids[start:first if piece == 0 else start + capacity]
                for name, value in zip(out, (doc_id, piece, start, len(part), part.tobytes()), strict=True):
                    out[name].append(value)
    sequence, offset, _ = best_fit(np.array(out["length"], np.int64), capacity)
    group = table.column("group")[0].as_py()
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(x, kind) for x, kind in zip(out.values(), types, strict=True)]
    return pa.table([*columns, pa.array(sequence + (group << 32)), pa.array(offset)],
                    [*out, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents and place them in as few sequences as best fit needs.

    ``docs`` has ``doc_id`` (bigint) and ``text``; null texts count as empty, and
    every row gets its own place, also where an id is null or repeated.  Each
    document ends with ``end_id``.  Longer documents than ``capacity`` are cut into
    full pieces behind a first one that takes the remainder; others stay whole.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset``.  Pieces fill their sequence without gaps.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    groups = chars // GROUP_CHARS + 1
    return (docs.withColumn("group", F.expr(f"pmod(xxhash64(doc_id, length(text)), {groups})"))
            .groupBy("group").applyInArrow(lambda table: _pack(table, tokenizer, capacity, end_id), _PIECES))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")

"""Groups of near-duplicate documents.

Documents are compared as sets of word shingles.

1. Each set gets a signature of min-hashes.  Documents with equal sets form a class,
   of which only the one with the smallest id is compared further.
2. A multi-index Hamming join finds signatures that differ in few places.  They are
   cut into chunks, so many that by the pigeonhole principle two near signatures
   differ in at most one place of some chunk; every chunk is indexed once for each
   place left out.  Signatures that meet are compared whole.
3. The candidates' components are compared on their full sets, which confirms links
   exactly; the links' components are the result.

Only edges that join parts of a group are passed on, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import group_starts, hash_sums, mix, ranges, read_table, shuffle_slots, text_buffer
from tickvault.llm.components import connected_components
from tickvault.session import shared_dir

#: Min-hashes in a signature, of 16 bits each.
PLACES = 48
#: Standard deviations by which linked signatures may differ more than on average: one link in 30,000 does.
MARGIN = 4
#: Members of an index bucket that are compared pair by pair; larger ones stay together unchecked.
BUCKET = 512
#: Documents whose full sets one task compares; larger groups are compared block by block.
BLOCK = 20_000
#: Bytes of text handled at once.
CHUNK = 1 << 20

_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_FOLD = (np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint8)
_FEATURES = "doc_id long, n_shingles long, high long, low long, signature binary"


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word; a long text is read in parts that end between words."""
    space = _SPACE[text]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    hashes, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + 2 * CHUNK, "right")))
        low = starts[first]
        sums, down = hash_sums(_FOLD[text[low:ends[last - 1]]])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes.append(mix((sums[b] - sums[a]) * down[a]))
        first = last
    return np.concatenate(hashes), starts


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of texts, chunk by chunk: number of the first text, hashes, and borders between texts."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        # A blank after each text keeps the words of neighbours apart.
        text = np.insert(data[offsets[first]:offsets[last]], offsets[first + 1:last] - offsets[first], 32)
        borders = offsets[first:last + 1] - offsets[first] + np.arange(last - first + 1)
        word, start = _word_hashes(text)
        owner = np.searchsorted(borders, start, "right") - 1
        count = np.bincount(owner, minlength=last - first)
        value = np.zeros(len(word), np.uint64)
        for i in range(words):
            ahead = np.r_[word[i:], np.zeros(min(i, len(word)), np.uint64)]
            value += np.where(i < count[owner], ahead, np.uint64(0)) * np.uint64(2 * pow(31, i + 3) + 1)
        place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        full = place <= np.maximum(0, count[owner] - words)
        value, owner = mix(value[full] + np.minimum(count[owner[full]], words).astype(np.uint64)), owner[full]
        order = np.lexsort((value, owner))
        order = order[group_starts(owner[order], value[order])]
        yield first, value[order], np.searchsorted(owner[order], np.arange(last - first + 1))
        first = last


def _features(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit hash and signature of each document's set."""
    factors = np.random.default_rng(3).integers(0, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for first, value, borders in shingle_sets(batch.column(1), words):
            size = np.diff(borders)
            filled = np.flatnonzero(size)
            starts = borders[:-1][filled]
            signature = np.zeros((len(size), PLACES), np.uint16)
            whole = np.zeros((2, len(size)), np.uint64)
            if len(filled):
                for i, factor in enumerate(factors):
                    signature[filled, i] = mix(np.minimum.reduceat(value * factor, starts)) >> np.uint64(48)
                whole[0, filled] = np.add.reduceat(value, starts)
                whole[1, filled] = np.add.reduceat(mix(value ^ np.uint64(0x5555555555555555)), starts)
            yield pa.record_batch([batch.column(0).slice(first, len(size)), pa.array(size), *(pa.array(x.view(np.int64)) for x in whole),
                                   pa.array([x.tobytes() for x in signature], pa.binary())],
                                  ["doc_id", "n_shingles", "high", "low", "signature"])


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PLACES)


def most_differences(similarity: float) -> int:
    """Places in which the signatures of linked documents differ at most."""
    return ceil(PLACES * (1 - similarity) + MARGIN * sqrt(PLACES * similarity * (1 - similarity)))


def _index(batches: Iterator[pa.RecordBatch], chunks: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Hash of every chunk without each of its places in turn."""
    borders = np.linspace(0, PLACES, chunks + 1).astype(int)
    factors = np.random.default_rng(5).integers(0, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        terms = mix((_signatures(batch.column(1)).astype(np.uint64) + np.uint64(1)) * factors)
        keys = [mix(terms[:, a:b].sum(1, dtype=np.uint64) - terms[:, i] + np.uint64(i))
                for a, b in zip(borders[:-1], borders[1:], strict=True) for i in range(a, b)]
        key = np.concatenate(keys)
        yield pa.record_batch([pa.array((key >> np.uint64(32)).astype(np.int64) % slots), pa.array(key.view(np.int64)),
                               pa.array(np.tile(batch.column(0).to_numpy(), PLACES))], ["slot", "key", "doc"])


def _buckets(table: pa.Table) -> pa.Table:
    """Members of buckets, one of several with the same members; ``bucket`` is null for edges from overfull ones."""
    key, doc = table.column("key").to_numpy(), table.column("doc").to_numpy()
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    starts = group_starts(key)
    size = np.diff(np.r_[starts, len(key)])
    members = np.add.reduceat(mix(doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts)
    several = np.flatnonzero(size > 1)
    _, one = np.unique(members[several], return_index=True)
    chosen = several[one]
    at = ranges(starts[chosen], size[chosen])
    first = np.repeat(doc[starts[chosen]], size[chosen])
    full = np.repeat(size[chosen] > BUCKET, size[chosen])
    return pa.table({"bucket": pa.array(np.repeat(members[chosen].view(np.int64), size[chosen]), mask=full),
                     "doc": doc[at], "first": first})


def _join(parent: dict[int, int], a: int, b: int) -> bool:
    """Unite two trees of a forest; false if they were one."""
    a, b = _root(parent, a), _root(parent, b)
    if a != b:
        parent[max(a, b)] = min(a, b)
    return a != b


def _root(parent: dict[int, int], a: int) -> int:
    while (up := parent.get(a, a)) != a:
        parent[a] = parent.get(up, up)
        a = up
    return a


def _near(table: pa.Table, most: int) -> pa.Table:
    """Edges that join all signatures of a bucket which lead to each other by few differences."""
    bucket, doc = table.column("bucket").to_numpy(), table.column("doc").to_numpy()
    order = np.lexsort((doc, bucket))
    bucket, doc, signature = bucket[order], doc[order], _signatures(table.column("signature"))[order]
    starts = group_starts(bucket)
    size = np.diff(np.r_[starts, len(doc)])
    pairs = starts[size == 2]
    pairs = pairs[(signature[pairs] != signature[pairs + 1]).sum(1) <= most]
    edges = [np.stack([doc[pairs], doc[pairs + 1]])]
    for start, count in zip(starts[size > 2], size[size > 2], strict=True):
        own, parent = signature[start:start + count], {}
        found = [(i, i + 1 + j) for i in range(count - 1)
                 for j in np.flatnonzero((own[i + 1:] != own[i]).sum(1) <= most).tolist() if _join(parent, i, i + 1 + j)]
        if found:
            edges.append(doc[start + np.array(found).T])
    a, b = np.concatenate(edges, axis=1)
    return pa.table({"a": a, "b": b})


def _confirm(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Edges of the components that full sets confirm, for each part of a candidate group."""
    table = table.sort_by([("part", "ascending"), ("doc_id", "ascending")])
    part, doc = table.column("part").to_numpy(), table.column("doc_id").to_numpy()
    texts = pa.concat_arrays(table.column("text").chunks) if len(table) else pa.array([], pa.string())
    sets = [value[a:b] for _, value, borders in shingle_sets(texts, words) for a, b in zip(borders[:-1], borders[1:], strict=True)]
    edges = []
    starts = group_starts(part)
    for start, end in zip(starts, np.r_[starts, len(part)][1:], strict=True):
        own = sets[start:end]
        size = np.array([len(x) for x in own])
        _, term = np.unique(np.concatenate(own), return_inverse=True)
        borders = np.cumsum(size) - size
        component, open_ = np.arange(len(own)), np.ones(len(own), bool)
        # A document is compared with all others.  Once those not yet compared are in one component, no link is left to find.
        while open_.any():
            names, count = np.unique(component[open_], return_counts=True)
            if len(names) == 1:
                break
            i = int(np.flatnonzero(open_ & (component != names[count.argmax()]))[0])
            open_[i] = False
            held = np.zeros(term.max() + 1, np.int64)
            held[term[borders[i]:borders[i] + size[i]]] = 1
            shared = np.add.reduceat(held[term], borders)
            linked = np.unique(component[100 * shared >= percent * (size + size[i] - shared)])
            component[np.isin(component, linked)] = linked[0]
        moved = np.flatnonzero(component != np.arange(len(own)))
        edges.append(np.stack([doc[start + moved], doc[start + component[moved]]]))
    a, b = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  Words are runs
    of anything but white space, with A-Z in lower case.  A shorter text than ``words`` is
    one shingle.  Null and blank texts have none and link with nothing.  Rows without a
    ``doc_id`` are left out; rows that repeat an id must repeat its text.

    Returns a row for each of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept``, true for that document.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    slots, most = shuffle_slots(docs.sparkSession), most_differences(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    features = docs.mapInArrow(partial(_features, words=words), _FEATURES).checkpoint()
    classes = (features.where("n_shingles > 0").groupBy("high", "low", "n_shingles")
               .agg(F.min("doc_id").alias("class"), F.min_by("signature", "doc_id").alias("signature")).checkpoint())
    signatures = classes.select(F.col("class").alias("doc"), "signature")

    buckets = (signatures.mapInArrow(partial(_index, chunks=most // 2 + 1, slots=slots), "slot long, key long, doc long")
               .groupBy("slot").applyInArrow(lambda table: _buckets(table), "bucket long, doc long, first long").checkpoint())
    members = buckets.where("bucket IS NOT NULL").select("bucket", "doc").distinct().join(signatures, "doc")
    near = (members.withColumn("slot", F.expr(f"pmod(bucket, {slots})")).groupBy("slot")
            .applyInArrow(lambda table: _near(table, most), "a long, b long"))
    overfull = buckets.where("bucket IS NULL").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    groups = connected_components(near.union(overfull))

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.expr("pmod(xxhash64(node), blocks)")
    parts = (groups.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(F.col("node").alias("doc_id"), F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    links = (docs.join(parts, "doc_id").withColumn("slot", F.expr(f"pmod(part, {slots})")).groupBy("slot")
             .applyInArrow(lambda table: _confirm(table, words, percent), "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "class")
    result = features.join(classes.drop("signature").join(linked, "class", "left"), ["high", "low", "n_shingles"], "left")
    component = F.coalesce("component", "class", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)

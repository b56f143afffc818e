"""Benchmark items that documents contain, also with small edits.

The CGK random walk turns edit distance into Hamming distance: it reads a string
byte by byte and, by a random rule for each step, either moves on or reads the same
byte again.  Strings that differ by few edits walk together for most steps.  A few
sampled steps of the walk make one hash; several walks with their own rules, and
several samples of each, make many chances to meet.

A window of a document starts at each of its words, and so do the windows of an
item.  A leak thus meets the index at any of its words, and an edit spoils only the
windows that start shortly before it.  What meets is checked by exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import hash_sums, ranges, read_table, text_buffer

#: Steps of a walk, steps in one sample of it, samples of each walk, and number of walks.  They are set to find 95 %
#: of the items with as many edits as the limit of 20 % allows, from items of 50 bytes on.
STEPS, SAMPLED, SAMPLES, WALKS = 32, 11, 8, 6
#: Items from this size on have so many windows that fewer walks find as many of them.
LONG, LONG_WALKS = 80, 2
#: Bytes of an item that are compared first where it meets a text, how far they may be shifted there, and the
#: share of edits up to which the whole item is compared; edits may lie closer here than in all of the item.
PIECE, SHIFT, ROUGH = 64, 12, 0.45
#: Bytes of text that are walked at once.
CHUNK = 1 << 18
#: Bytes of benchmark text that one pass over the documents compares with.
ITEM_BLOCK = 1 << 20

_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: White space of more than one byte, filled up to three, and the bytes that begin it.
_WIDE = np.array([int.from_bytes(c.encode().ljust(3, b"\0")) for c in map(chr, range(0x80, 0x3001)) if c.isspace()])
_WIDE_LEAD = np.isin(np.arange(256), _WIDE >> 16)
#: White space to blanks, A-Z to a-z.
_FOLD = np.where(_SPACE, 32, np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint8)
_MATCHES = "doc_id long, item_id long, start long, end long, edits int, similarity double"


def _rules() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each walk and step: which bytes move it on, which samples hold it, and a random word for each byte."""
    random = np.random.default_rng(7)
    moves = random.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int64)
    sampled = np.array([[np.isin(np.arange(STEPS), random.choice(STEPS, SAMPLED, replace=False)) for _ in range(SAMPLES)]
                        for _ in range(WALKS)])
    return moves, sampled, random.integers(0, 1 << 64, (WALKS, STEPS, 256), dtype=np.uint64)


_MOVES, _SAMPLED, _WORDS = _rules()


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text in lower case with one blank for each run of white space, and where each of its bytes lay."""
    text = _FOLD[data]
    lead = np.flatnonzero(_WIDE_LEAD[data])
    if len(lead):
        a, b, c = (data.take(lead + i, mode="clip").astype(np.int64) for i in range(3))
        wide = np.isin(a << 16 | b << 8 | np.where(a == 0xC2, 0, c), _WIDE)  # 0xC2 begins two bytes, the others three
        text[lead[wide]] = text[lead[wide] + 1] = 32
        text[lead[wide & (a != 0xC2)] + 2] = 32
    space = text == 32
    space[1:] &= space[:-1].copy()
    space[:1] = False
    kept = np.flatnonzero(~space)
    return text[kept], kept


def word_starts(text: np.ndarray) -> np.ndarray:
    space = text == 32
    return np.flatnonzero(~space & np.r_[True, space[:-1]])


def walk_hashes(text: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
    """A row of hashes for each sample of the walk from each start; ``text`` needs ``STEPS`` bytes behind the last."""
    at, total = starts.copy(), np.zeros((SAMPLES, len(starts)), np.uint64)
    for step in range(STEPS):
        read = text.take(at).astype(np.int64)
        words = _WORDS[walk, step].take(read)
        for sample in np.flatnonzero(_SAMPLED[walk, :, step]):
            total[sample] += words
        at += _MOVES[walk, step].take(read)
    return total


def part_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` bytes from each start, by the sums of ``hash_sums``."""
    return (sums[0][starts + size] - sums[0][starts]) * sums[1][starts]


class ItemIndex:
    """Walk hashes of benchmark items, with a bit table for each sample that most other hashes fail."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [x for x, _ in items]
        self.texts = [fold(np.frombuffer(text.strip().encode(), np.uint8))[0] for _, text in items]
        self.sizes = np.array([len(x) for x in self.texts], np.int64)
        keys, owners, offsets = [], [], []
        self.bits = np.zeros((WALKS, SAMPLES, 1 << 18), bool)
        for i, text in enumerate(self.texts):
            starts = word_starts(text)
            # A walk reads about half as many bytes as it has steps; one that leaves the item meets nothing.
            starts = starts[starts <= len(text) - STEPS // 2] if len(text) >= STEPS else starts[:0]
            text = np.r_[text, np.zeros(STEPS, np.uint8)]
            # The item's own size decides, so that it is found alike beside any other items.
            for walk in range(LONG_WALKS if self.sizes[i] >= LONG else WALKS):
                hashes = walk_hashes(text, starts, walk)
                self.bits[walk, np.arange(SAMPLES)[:, None], (hashes >> np.uint64(46)).astype(np.int64)] = True
                keys.append(hashes.ravel())
                owners.append(np.full(len(keys[-1]), i))
                offsets.append(np.tile(starts, SAMPLES))
        keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
        self.walks = np.flatnonzero(self.bits.any(axis=(1, 2))).tolist()  # the others hold nothing to meet
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)])[order]
        self.offsets = np.concatenate([*offsets, np.zeros(0, np.int64)])[order]
        self.pieces = np.cumsum([0, *(max(0, len(x) - PIECE // 2 - 1) // (PIECE // 2) + 1 for x in self.texts)])
        # Items too short for a walk are looked up word for word: by size, their hashes and positions.
        self.short = {}
        for size in np.unique(self.sizes[(self.sizes > 0) & (self.sizes < STEPS)]).tolist():
            same = np.flatnonzero(self.sizes == size)
            hashes = np.array([part_hashes(hash_sums(self.texts[i]), np.zeros(1, np.int64), size)[0] for i in same], np.uint64)
            order = np.argsort(hashes)
            self.short[size] = hashes[order], same[order]
        # For each piece, the places of each byte; bytes share 32 classes, which can only lower the edits.
        self.masks = np.zeros((self.pieces[-1], 32), np.uint64)
        for i, text in enumerate(self.texts):
            rows = np.arange(self.pieces[i], self.pieces[i + 1])
            places = np.arange(min(PIECE, len(text)))
            begins = np.minimum((rows - rows[0]) * (PIECE // 2), max(0, len(text) - PIECE))
            np.bitwise_or.at(self.masks, (rows[:, None], text[begins[:, None] + places] & 31), np.uint64(1) << places.astype(np.uint64))

    def short_meetings(self, text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Short items that stand word for word in one of the texts between ``borders``, and where."""
        met, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if self.short:
            starts = np.union1d(word_starts(text), borders[:-1][np.diff(borders) > 0])
            ends = borders[np.searchsorted(borders, starts, "right")]
            sums = hash_sums(text)
            for size, (hashes, items) in self.short.items():
                own = starts[starts + size <= ends]
                end = own + size
                own = own[(end == ends[starts + size <= ends]) | (text.take(end, mode="clip") == 32)]
                found = part_hashes(sums, own, size)
                low = np.searchsorted(hashes, found)
                count = np.searchsorted(hashes, found, "right") - low
                met.append(items[ranges(low, count)])
                places.append(np.repeat(own, count))
        return np.concatenate(met), np.concatenate(places)

    def meetings(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items met, and where in the text they would begin."""
        met, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for walk in self.walks:
            for bits, keys in zip(self.bits[walk], walk_hashes(text, starts, walk), strict=True):
                near = np.flatnonzero(bits.take((keys >> np.uint64(46)).astype(np.int64)))
                low = np.searchsorted(self.keys, keys[near])
                count = np.searchsorted(self.keys, keys[near], "right") - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                met.append(np.repeat(starts[near], count))
                places.append(at)
        met, at = np.concatenate(met), np.concatenate(places)
        owners, begins = self.owners[at], met - self.offsets[at]
        rows = np.minimum(self.offsets[at] // (PIECE // 2), np.diff(self.pieces)[owners] - 1)
        # Several samples and words may meet at the same place.
        _, once = np.unique((self.pieces[owners] + rows) * (2 * len(text)) + begins + len(text), return_index=True)
        owners, begins, rows = owners[once], begins[once], rows[once]
        like = self.rough_edits(text, owners, begins, rows) <= ROUGH * np.minimum(self.sizes[owners], PIECE)
        return owners[like], begins[like]

    def rough_edits(self, text: np.ndarray, owners: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """At most the fewest edits between a piece of each item and the text near its place; ``closest`` for many at once."""
        sizes = self.sizes[owners]
        at = begins + np.minimum(rows * (PIECE // 2), np.maximum(0, sizes - PIECE)) - SHIFT
        masks, base = self.masks.ravel(), (self.pieces[owners] + rows) * 32
        one, top = np.uint64(1), (np.minimum(sizes, PIECE) - 1).astype(np.uint64)
        plus, minus = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
        edits = np.minimum(sizes, PIECE)
        best = edits.copy()
        for step in range(PIECE + 2 * SHIFT):
            same = masks.take(base + (text.take(at + step, mode="clip") & 31))
            across = same | minus
            diagonal = (((same & plus) + plus) ^ plus) | same
            up, down = minus | ~(diagonal | plus), plus & diagonal
            edits += (up >> top & one).astype(np.int64) - (down >> top & one).astype(np.int64)
            np.minimum(best, edits, out=best)
            up, down = up << one, down << one
            plus, minus = down | ~(across | up), up & across
        return best


def closest(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits that turn the pattern into some part of the text, and where that part first ends.

    One bit vector holds a column of the edit distance table.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, edits = full, 0, size
    best, end = size, 0
    for j, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = same | minus
        diagonal = (((same & plus) + plus) ^ plus) | same
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(across | up) & full, up & across
        if edits < best:
            best, end = edits, j
    return best, end


def find_in_text(text: np.ndarray, index: ItemIndex, owners: np.ndarray, begins: np.ndarray, similarity: float) -> list[tuple]:
    """The closest occurrence of each met item: item, start, end, edits, similarity."""
    found = []
    order = np.lexsort((begins, owners))
    owners, begins = owners[order], begins[order]
    for item in np.unique(owners).tolist():
        pattern = index.texts[item]
        slack = int((1 - similarity) * len(pattern) + 1e-6) + 1  # one more than the edits allowed
        own = np.unique(begins[owners == item])
        best = None
        for group in np.split(own, np.flatnonzero(np.diff(own) > slack) + 1):
            low = max(0, int(group[0]) - slack)
            window = text[low:int(group[-1]) + len(pattern) + slack].tobytes()
            at = window.find(pattern.tobytes())
            if at >= 0:
                edits, start, end = 0, at, at + len(pattern)
            else:
                edits, end = closest(pattern.tobytes(), window)
                if edits >= slack:
                    continue
                start = end - closest(pattern[::-1].tobytes(), window[:end][::-1])[1]
            if best is None or edits < best[2]:
                best = (low + start, low + end, edits)
            if not edits:
                break
        if best:
            found.append((index.ids[item], *best, 1 - best[2] / len(pattern)))
    return found


def _matches(texts: pa.Array, index: ItemIndex, similarity: float) -> Iterator[tuple[int, list[tuple]]]:
    """Position of each text that holds items, and those items by byte range."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        low = int(offsets[first])
        chunk, places = fold(data[low:offsets[last]])
        borders = np.searchsorted(places, offsets[first:last + 1] - low)
        padded = np.r_[chunk, np.zeros(STEPS + 1, np.uint8)]
        owners, begins = ([x] for x in index.short_meetings(chunk, borders))
        # A long text is walked in steps; its windows may still reach over their end.
        for at in range(0, len(chunk), CHUNK):
            starts = word_starts(chunk[at:at + CHUNK]) + at
            x, y = index.meetings(padded, starts)
            owners.append(x)
            begins.append(y)
        if len(owners := np.concatenate(owners)):
            begins = np.concatenate(begins)
            # An item that begins before its text does, by a few edits, still belongs to the text that it met.
            middle = begins + np.array([len(x) // 2 for x in index.texts])[owners]
            text = np.clip(np.searchsorted(borders, middle, "right") - 1, 0, last - first - 1)
            for i in np.unique(text).tolist():
                own = text == i
                if found := find_in_text(chunk[borders[i]:borders[i + 1]], index, owners[own], begins[own] - borders[i], similarity):
                    at = places[borders[i]:] - (offsets[first + i] - low)
                    yield first + i, [(item, int(at[start]), int(at[end - 1]) + 1, *rest) for item, start, end, *rest in found]
        first = last


def _list(batches: Iterator[pa.RecordBatch], index: Broadcast, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, found in _matches(batch.column(1), index.value, similarity):
            text = batch.column(1)[i].as_py().encode()
            for item, start, end, edits, share in found:
                start, end = (len(text[:x].decode(errors="ignore")) for x in (start, end))
                rows.append((batch.column(0)[i].as_py(), item, start, end, edits, share))
        if rows:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                  ["doc_id", "item_id", "start", "end", "edits", "similarity"])


def _drop(batches: Iterator[pa.RecordBatch], index: Broadcast, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(len(batch), bool)
        keep[[i for i, _ in _matches(batch.column("text"), index.value, similarity)]] = False
        yield batch.filter(pa.array(keep))


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, each made into an index that every task gets."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK + 1
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([tuple(x) for x in rows]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items inside documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  Case does not count, nor do the kind and length of white
    space.  An item is found where the edits between it and the passage are at most
    ``1 - similarity`` of its bytes; close to a limit of 20 %, a few in a hundred are missed,
    and more of those below 50 bytes.  Items of fewer than ``STEPS`` bytes are found word for
    word only.  Null and blank items match nothing.

    Returns the closest passage for each row of ``docs`` and item: ``doc_id``, ``item_id``,
    ``start`` and ``end`` in characters, ``edits`` and ``similarity``.  Each block of items
    takes one pass over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [docs.mapInArrow(partial(_list, index=index, similarity=similarity), _MATCHES) for index in _indexes(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        docs = docs.mapInArrow(partial(_drop, index=index, similarity=similarity), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Removal of passages that an earlier document already holds.

A byte goes if some string of ``match_bytes`` bytes that covers it also starts in
a document with a smaller id.  The method is prefix-free parsing.  A rolling hash
triggers at the smallest seed of each window, which cuts every text into phrases
whose borders depend on the text alone, so that copies are cut alike.  Seeds that are
frequent in the corpus trigger only where a window holds no other, as all that
surrounds them would else meet in one task; ``frequent_seeds`` counts them first.

1. ``_parse`` turns each text into its phrases.  What repeats within a task is
   settled there, so that a phrase which fills much of the corpus leaves each
   task only once.
2. ``_compare_phrases`` sorts the parse: a phrase that an earlier document holds
   is a repeat as a whole.  Phrases that share a trigger but differ may share a
   part; they form the dictionary.
3. ``_phrase_texts`` fetches the bytes of the dictionary's phrases.
4. ``_sort_suffixes`` builds the suffix array of the dictionary, one trigger's
   phrases together.  Suffixes equal in ``match_bytes`` bytes stand side by side
   there, which gives the earliest document of each.
5. ``_cut`` applies the repeated ranges to the texts.

Rows travel as packed columns, a few per task and slot.  The texts are shuffled
once; Spark reuses that exchange for steps 3 and 5.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import (by_slot, group_starts, hash_sums, mix, pack, ranges, read_table,
                                  shuffle_slots, text_buffer, unpack)
from tickvault.session import shared_dir

#: Bytes of text that are hashed at once.
CHUNK = 1 << 20
#: Phrases that a task gathers before it compares and passes them on.
POOL = 1 << 19
#: Longest phrase, in start positions; repetitive text would else form endless ones.
LONGEST = 64
#: Seeds are this much shorter than a match, so that each match holds some trigger.
SEED_SHARE = 0.4
#: Seeds are counted in two to the power of this many buckets.
BUCKET_BITS = 20

_PACKED = "slot long, kind int, trigger binary, phrase binary, doc binary, start binary, length binary"
_TEXTS = "slot long, trigger binary, doc binary, start binary, length binary, text binary"
_FIELDS = {"trigger": (np.uint32, None), "phrase": (np.uint64, 6), "doc": (np.int64, None),
           "start": (np.int64, 5), "length": (np.uint8, None)}


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _seeds(data: np.ndarray, match_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sums of ``hash_sums`` with their factors, and the hash and bucket of the seed at each byte."""
    seed = max(1, int(match_bytes * SEED_SHARE))
    sums, down = hash_sums(data)
    seeds = mix((sums[seed:] - sums[:-seed]) * down[:len(data) - seed + 1])
    return sums, down, seeds, (seeds >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_seeds(batches: Iterator[pa.RecordBatch], match_bytes: int, share: float) -> Iterator[pa.RecordBatch]:
    """A task's buckets with at least ``share`` of its seeds, and all its seeds as bucket -1."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for _, _, data, _ in _pieces(batches, match_bytes):
        if len(data) >= match_bytes:
            counts += np.bincount(_seeds(data, match_bytes)[3], minlength=len(counts))
    total = int(counts.sum())
    at = np.flatnonzero(counts >= max(1, share * total))
    yield pa.record_batch([pa.array(np.r_[-1, at]), pa.array(np.r_[total, counts[at]])], ["bucket", "seeds"])


def frequent_seeds(docs: DataFrame, slots: int, match_bytes: int) -> np.ndarray:
    """Buckets of the seeds that could fill a slot on their own.

    A phrase comes from some 16 bytes, so a seed does that from one in ``16 * slots`` of
    all seeds on.  Each task reports what reaches half that share among its own seeds.  The
    rest of such a seed is then less than half, so the reports add up to the other half
    at least.  There are at most ``2 ** BUCKET_BITS`` buckets, whatever the size of the corpus.
    """
    half = 1 / (1 << BUCKET_BITS) + 1 / (32 * slots)
    counted = docs.select("doc_id", "text").mapInArrow(
        partial(_count_seeds, match_bytes=match_bytes, share=half), "bucket long, seeds long")
    table = counted.groupBy("bucket").agg(F.sum("seeds").alias("seeds")).toArrow()
    bucket, seeds = table["bucket"].to_numpy(), table["seeds"].to_numpy()
    return bucket[(bucket >= 0) & (seeds >= half * seeds[bucket < 0].sum())]


def phrases(data: np.ndarray, offsets: np.ndarray, match_bytes: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into phrases: trigger, hash of the phrase, text number, start, length.

    A phrase holds the starts of ``length`` strings of ``match_bytes`` bytes that
    share their trigger; its hash covers those strings whole.  ``frequent`` marks the
    buckets whose seeds come last as triggers.
    """
    n = len(data)
    if n < match_bytes:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, down, seeds, bucket = _seeds(data, match_bytes)
    ranked = seeds >> np.uint64(1) | frequent[bucket].astype(np.uint64) << np.uint64(63)
    trigger = _sliding_min(ranked, match_bytes - (n - len(seeds)))
    text_starts, text_ends = offsets[:-1], offsets[1:] - match_bytes + 1
    changes = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1
    at = np.searchsorted(offsets, changes, "right") - 1
    changes = changes[(changes > text_starts[at]) & (changes < text_ends[at])]
    starts = np.sort(np.r_[changes, text_starts[text_ends > text_starts]])
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.r_[starts[1:], n], text_ends[text])
    parts = (ends - starts + LONGEST - 1) // LONGEST
    nth = ranges(np.zeros(len(parts), np.int64), parts)
    text, ends = np.repeat(text, parts), np.repeat(ends, parts)
    starts = np.repeat(starts, parts) + nth * LONGEST
    length = np.minimum(ends - starts, LONGEST)
    whole = mix((sums[starts + length + match_bytes - 1] - sums[starts]) * down[starts] + length.astype(np.uint64))
    return trigger[starts], whole, text, starts - offsets[text], length


def _pieces(batches: Iterator[pa.RecordBatch], match_bytes: int) -> Iterator[tuple]:
    """Texts in chunks of bounded size: ids, start of each in its text, bytes, offsets."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_buffer(batch.column(1))
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
            low, high = int(offsets[first]), int(offsets[last])
            for at in range(low, max(high, low + 1), CHUNK):  # more than one step for a long text only
                end = min(high, at + CHUNK + match_bytes - 1)
                cuts = offsets[first:last + 1] - low if high - low <= CHUNK else np.array([0, end - at])
                yield ids[first:last], at - low, data[at:end], cuts
            first = last


def _rows(kind: int, slots: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {"slot": [], "kind": [], **{name: [] for name in _FIELDS}}
    for slot, at in by_slot(slots):
        out["slot"].append(slot)
        out["kind"].append(kind)
        for name, (dtype, width) in _FIELDS.items():
            out[name].append(pack(columns[name][at].astype(dtype), width) if name in columns else None)
    if out["slot"]:
        yield pa.record_batch([pa.array(out["slot"], pa.int64()), pa.array(out["kind"], pa.int32()),
                               *(pa.array(out[name], pa.binary()) for name in _FIELDS)],
                              ["slot", "kind", *_FIELDS])


def _parse(batches: Iterator[pa.RecordBatch], slots: int, match_bytes: int, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases by trigger (kind 0), and ranges already known as repeats (kind 1)."""
    pool, size = [], 0
    frequent = np.zeros(1 << BUCKET_BITS, bool)
    frequent[buckets] = True

    def settle() -> Iterator[pa.RecordBatch]:
        trigger, phrase, doc, start, length = (np.concatenate(x) for x in zip(*pool, strict=True))
        order = np.lexsort((doc, phrase))
        groups = group_starts(phrase[order])
        first = np.empty_like(doc)
        first[order] = np.repeat(doc[order][groups], np.diff(np.r_[groups, len(doc)]))
        repeat, new = np.flatnonzero(doc > first), np.flatnonzero(doc == first)
        yield from _rows(1, doc[repeat] % slots, {"doc": doc[repeat], "start": start[repeat], "length": length[repeat]})
        yield from _rows(0, (trigger[new] >> np.uint64(32)).astype(np.int64) % slots, {
            "trigger": trigger[new], "phrase": phrase[new], "doc": doc[new], "start": start[new], "length": length[new]})

    for ids, base, data, offsets in _pieces(batches, match_bytes):
        trigger, phrase, text, start, length = phrases(data, offsets, match_bytes, frequent)
        if len(text):
            pool.append((trigger, phrase, ids[text], start + base, length))
            size += len(text)
        if size >= POOL:
            yield from settle()
            pool, size = [], 0
    if pool:
        yield from settle()


def _columns(table: pa.Table, names: list[str]) -> list[np.ndarray]:
    return [np.concatenate([unpack(x, *_FIELDS[name]) for x in table.column(name).to_pylist()] or [np.zeros(0, _FIELDS[name][0])])
            for name in names]


def _compare_phrases(table: pa.Table, slots: int) -> pa.Table:
    """Whole phrases that an earlier document holds (kind 1), and the dictionary (kind 2)."""
    known = _columns(table.filter(pc.field("kind") == 1), ["doc", "start", "length"])
    trigger, phrase, doc, start, length = _columns(table.filter(pc.field("kind") == 0), list(_FIELDS))
    order = np.lexsort((doc, phrase, trigger))
    trigger, phrase, doc, start, length = (x[order] for x in (trigger, phrase, doc, start, length))
    same = group_starts(trigger, phrase)
    first = np.repeat(doc[same], np.diff(np.r_[same, len(doc)]))
    repeat = doc > first
    near = group_starts(trigger)
    several = np.minimum.reduceat(first, near) < np.maximum.reduceat(first, near) if len(near) else near
    part = np.repeat(several, np.diff(np.r_[near, len(doc)])).astype(bool) & ~repeat
    whole = [np.r_[x, y[repeat]] for x, y in zip(known, (doc, start, length), strict=True)]
    found = [*_rows(1, whole[0] % slots, dict(zip(("doc", "start", "length"), whole, strict=True))),
             *_rows(2, doc[part] % slots, {"trigger": trigger[part], "doc": doc[part], "start": start[part], "length": length[part]})]
    return pa.Table.from_batches(found, _schema()) if found else _schema().empty_table()


def _schema() -> pa.Schema:
    return pa.schema([("slot", pa.int64()), ("kind", pa.int32()), *((name, pa.binary()) for name in _FIELDS)])


def _texts(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = docs.column("text").combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    return docs.column("doc_id").to_numpy(), *text_buffer(column)


def _phrase_texts(docs: pa.Table, wanted: pa.Table, slots: int, match_bytes: int) -> pa.Table:
    """The bytes of the dictionary's phrases, dealt out by trigger."""
    ids, data, offsets = _texts(docs)
    trigger, doc, start, length = _columns(wanted, ["trigger", "doc", "start", "length"])
    order = np.argsort(ids, kind="stable")
    low = offsets[:-1][order[np.searchsorted(ids[order], doc)]] + start if len(doc) else start
    out: dict[str, list] = {name: [] for name in ("slot", "trigger", "doc", "start", "length", "text")}
    for slot, at in by_slot(trigger.astype(np.int64) % slots):
        out["slot"].append(slot)
        for name, x in (("trigger", trigger), ("doc", doc), ("start", start), ("length", length)):
            out[name].append(pack(x[at], _FIELDS[name][1]))
        out["text"].append(pack(data[ranges(low[at], length[at].astype(np.int64) + match_bytes - 1)]))
    return pa.table([pa.array(x, pa.int64() if name == "slot" else pa.binary()) for name, x in out.items()], list(out))


def _sort_suffixes(table: pa.Table, slots: int, match_bytes: int) -> pa.Table:
    """Ranges of the dictionary that start with a string of an earlier document."""
    trigger, doc, start, length = _columns(table, ["trigger", "doc", "start", "length"])
    text = np.concatenate([unpack(x, np.uint8) for x in table.column("text").to_pylist()])
    length = length.astype(np.int64)
    size = length + match_bytes - 1
    base = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(doc)), length)
    shift = ranges(np.zeros(len(doc), np.int64), length)
    windows = np.lib.stride_tricks.sliding_window_view(text, match_bytes)
    found = []
    by_trigger = np.argsort(trigger[owner], kind="stable")
    groups = group_starts(trigger[owner][by_trigger])
    step, at = 1 << 18, 0
    while at < len(groups):  # whole triggers, as many as fit in bounded memory
        stop = max(at + 1, int(np.searchsorted(groups, groups[at] + step)))
        own = by_trigger[groups[at]:groups[stop] if stop < len(groups) else len(by_trigger)]
        suffixes = np.ascontiguousarray(windows[base[owner[own]] + shift[own]]).view(f"S{match_bytes}").ravel()
        order = np.argsort(suffixes, kind="stable")
        equal = group_starts(suffixes[order])
        docs = doc[owner[own]][order]
        first = np.repeat(np.minimum.reduceat(docs, equal), np.diff(np.r_[equal, len(docs)]))
        found.append(own[order[docs > first]])
        at = stop
    at = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    runs = group_starts(owner[at], at - np.arange(len(at)))
    count = np.diff(np.r_[runs, len(at)])
    at = at[runs]
    rows = [*_rows(1, doc[owner[at]] % slots, {"doc": doc[owner[at]], "start": start[owner[at]] + shift[at], "length": count})]
    return pa.Table.from_batches(rows, _schema()) if rows else _schema().empty_table()


def _cut(docs: pa.Table, repeats: pa.Table, match_bytes: int, digest: bool) -> pa.Table:
    """Each text without its repeated ranges."""
    ids, data, offsets = _texts(docs)
    doc, start, length = _columns(repeats, ["doc", "start", "length"])
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + length + match_bytes - 1)[order]
    removed, spans, kept = [], [], []
    for i, key in enumerate(ids):
        text = data[offsets[i]:offsets[i + 1]]
        a, b = np.searchsorted(doc, key), np.searchsorted(doc, key, "right")
        low, high = start[a:b], np.maximum.accumulate(end[a:b])
        new = np.flatnonzero(np.r_[True, low[1:] > high[:-1]]) if len(low) else np.zeros(0, np.int64)
        low, high = low[new], high[np.r_[new[1:] - 1, len(high) - 1]] if len(new) else low[new]
        rest = b"".join(text[x:y].tobytes() for x, y in zip([0, *high], [*low, len(text)], strict=True))
        removed.append(len(text) - len(rest))
        spans.append([{"start": x, "end": y} for x, y in zip(low.tolist(), high.tolist(), strict=True)])
        kept.append(hashlib.sha256(rest).hexdigest() if digest else rest)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([pa.array(ids, pa.int64()), pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, span), pa.array(kept, pa.string() if digest else pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeats(docs: DataFrame, match_bytes: int = 50, digest: bool = False) -> DataFrame:
    """Remove what an earlier document already holds from every text.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  A
    null text counts as empty, rows without a ``doc_id`` are left out, and rows
    that repeat a ``doc_id`` must repeat its text.  Matches never cross texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed byte ranges,
    the end exclusive) and ``kept``: the remaining bytes, as binary because a cut
    may split a character, or with ``digest`` their SHA-256 in lower-case hex.
    """
    if match_bytes < 2:
        raise ValueError("match_bytes must be 2 or more")
    shared_dir(docs.sparkSession)  # checkpoints go there
    slots = shuffle_slots(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    placed = docs.select(F.expr(f"pmod(doc_id, {slots})").alias("slot"), "doc_id", "text").groupBy("slot")
    parse = partial(_parse, slots=slots, match_bytes=match_bytes, buckets=frequent_seeds(docs, slots, match_bytes))
    # Two later steps read the comparison; a reliable checkpoint keeps it from being made twice.
    compared = (docs.mapInArrow(parse, _PACKED).groupBy("slot")
                .applyInArrow(lambda table: _compare_phrases(table, slots), _PACKED).checkpoint())
    texts = placed.cogroup(compared.where("kind = 2").groupBy("slot")).applyInArrow(
        lambda left, right: _phrase_texts(left, right, slots, match_bytes), _TEXTS)
    parts = texts.groupBy("slot").applyInArrow(
        lambda table: _sort_suffixes(table, slots, match_bytes), _PACKED)
    repeats = compared.where("kind = 1").unionByName(parts)
    return placed.cogroup(repeats.groupBy("slot")).applyInArrow(
        lambda left, right: _cut(left, right, match_bytes, digest),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
        f"kept {'string' if digest else 'binary'}")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what remains after removing passages of 50 bytes or more seen earlier."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), match_bytes=50, digest=True)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.col("kept").alias("kept_sha256"))

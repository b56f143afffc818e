"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Two tokens are linked where their bytes overlap.  Each range of documents has an
inverted index: for every pair of linked ids a compressed bitmap of the documents that
hold it, and bit planes with how often they do.  Counting bits gives the documents of a
pair in the range, and the ranges add up to the corpus.  The counts then travel back
along the postings to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.arrays import group_starts, pack, ranges, read_table, unpack
from tickvault.llm.tokens import byte_level_encoding, byte_level_ids
from tickvault.session import shared_dir

#: Bytes of text and documents in one range, at most (but for a longer single text), and bytes aligned at once.
RANGE, DOCS, CHUNK = 8 << 20, 1 << 16, 1 << 20

_STATS = pa.struct([("doc_id", pa.int64()), *((x, pa.int64()) for x in ("n_a", "n_b", "n_groups", "n_links")),
                    ("groups_sha256", pa.string())])
_PLANE = pa.struct([("pair", pa.binary()), ("word", pa.binary()), ("bits", pa.binary())])
_INDEX = pa.schema([("range", pa.int64()), ("docs", pa.list_(_STATS)), ("pairs", pa.binary()), ("planes", pa.list_(_PLANE))])
_INDEX_DDL = ("range long, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
              "pairs binary, planes array<struct<pair: binary, word: binary, bits: binary>>")
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Vocabulary:
    """The bytes of each token, and its id in decimal digits."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(x) for x in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.digits = np.array([str(i) for i in range(len(tokens))], "S10").view(np.uint8).reshape(-1, 10)

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.length[ids])]


@lru_cache(maxsize=2)
def _byte_level(path: str) -> Vocabulary:
    encoding = byte_level_encoding(path)
    return Vocabulary([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Vocabulary([bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode()
                              for i, x in enumerate(names)])


def _of_docs(ids: list[list[int]], vocabulary: Vocabulary, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one row, and the bytes that each text's tokens make up."""
    flat = np.fromiter((i for own, take in zip(ids, wanted, strict=True) if take for i in own), np.int64)
    doc = np.repeat(np.arange(len(ids)), [len(own) if take else 0 for own, take in zip(ids, wanted, strict=True)])
    return flat, np.bincount(doc, vocabulary.length[flat], len(ids)).astype(np.int64)


def align(texts: list[str], tokenizers: tuple[str, str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Counts and digest of each text's groups; then for every link its text and its pair of ids.

    A text counts as encoded with a blank before it.  Texts that either tokenizer does
    not give back byte for byte have no tokens.
    """
    a_words, (model, b_words) = _byte_level(tokenizers[0]), _pieces(tokenizers[1])
    data = [b" " + x.encode() for x in texts]
    a_ids, b_ids = [byte_level_ids(tokenizers[0], " " + x, special=False) for x in texts], model.encode(texts, num_threads=1)
    size = np.array([len(x) for x in data], np.int64)
    usable = size > 1
    while True:  # once for lengths, once for bytes, and once more if texts were left out
        a, a_size = _of_docs(a_ids, a_words, usable)
        b, b_size = _of_docs(b_ids, b_words, usable)
        right = usable & (a_size == size) & (b_size == size)
        if (right == usable).all():
            want = np.frombuffer(b"".join(x for x, take in zip(data, usable, strict=True) if take), np.uint8)
            wrong = np.flatnonzero((a_words.text(a) != want) | (b_words.text(b) != want))
            if not len(wrong):
                break
            right[np.searchsorted(np.cumsum(size * usable), wrong, "right")] = False
        usable = right

    ends = [np.zeros(len(want) + 1, bool) for _ in "ab"]
    for marks, words, ids in zip(ends, (a_words, b_words), (a, b), strict=True):
        marks[np.cumsum(words.length[ids])] = True
    end = np.flatnonzero(ends[0] | ends[1])  # each link ends where one of its tokens does
    ends_a, ends_b = ends[0][end], ends[1][end]
    both = ends_a & ends_b
    link_a, link_b, group = (np.cumsum(x) - x for x in (ends_a, ends_b, both))
    borders = np.r_[0, np.searchsorted(end, np.cumsum(size * usable), "right")]
    doc = np.repeat(np.arange(len(texts)), np.diff(borders))

    # The groups as text: ids of one side joined by ",", the sides by "|", the groups by ";".
    part = np.r_[2 * group[ends_a], 2 * group[ends_b] + 1]
    order = np.argsort(part, kind="stable")
    digits = np.pad(np.concatenate([a_words.digits[a], b_words.digits[b]])[order], ((0, 0), (0, 1)))
    part, token_doc = part[order], np.r_[doc[ends_a], doc[ends_b]][order]
    following, next_doc = np.r_[part[1:], -1], np.r_[token_doc[1:], -1]
    between = np.select([next_doc != token_doc, following == part, part % 2 == 0], [0, ord(","), ord("|")], ord(";"))
    digits[np.arange(len(digits)), (digits != 0).sum(1)] = between
    shown = digits != 0
    written = np.r_[0, np.cumsum(np.bincount(token_doc, shown.sum(1), len(texts)).astype(np.int64))]
    line = digits[shown].tobytes()
    counts = [np.bincount(doc[x], minlength=len(texts)).tolist() for x in (ends_a, ends_b, both, slice(None))]
    digests = [hashlib.sha256(line[s:e]).hexdigest() if e > s else "" for s, e in zip(written[:-1], written[1:], strict=True)]
    return list(zip(*counts, digests, strict=True)), doc, a[link_a] * len(b_words.length) + b[link_b]


def _bitmap(pair: np.ndarray, doc: np.ndarray) -> dict[str, bytes]:
    """Documents of each pair as the words of its bitmap that are not zero."""
    word = doc >> 6
    starts = group_starts(pair, word)
    bits = np.bitwise_or.reduceat(np.uint64(1) << (doc & 63).astype(np.uint64), starts) if len(starts) else np.zeros(0, np.uint64)
    return {"pair": pack(np.diff(pair[starts], prepend=0).astype(np.uint32)), "word": pack(word[starts].astype(np.uint16)), "bits": pack(bits)}


def _read_bitmap(plane: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.cumsum(unpack(plane["pair"], np.uint32).astype(np.int64)), unpack(plane["word"], np.uint16).astype(np.int64),
            unpack(plane["bits"], np.uint64))


def _postings(number: int, stats: list[dict], links: list[np.ndarray]) -> pa.RecordBatch:
    """One range: its documents, its pairs, and their bitmaps.

    The first bitmap holds the documents of each pair, the others the binary digits of
    how many more links than one they have.
    """
    key = np.sort(np.concatenate([*links, np.zeros(0, np.int64)]))
    starts = group_starts(key)
    more = np.diff(np.r_[starts, len(key)]) - 1
    pair, doc = np.divmod(key[starts], DOCS)
    first = group_starts(pair)
    index = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(pair)]))
    planes = [_bitmap(index, doc)]
    for digit in range(int(more.max(initial=0)).bit_length()):
        held = (more >> digit) & 1 == 1
        planes.append(_bitmap(index[held], doc[held]))
    row = {"range": number, "docs": stats, "pairs": pack(np.diff(pair[first], prepend=0)), "planes": planes}
    return pa.RecordBatch.from_pylist([row], _INDEX)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str], int]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK or len(ids) == 4096:
                yield ids, texts, size
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts, size


def _index(batches: Iterator[pa.RecordBatch], tokenizers: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    number, size = TaskContext.get().partitionId() << 32, 0
    stats, links = [], []
    for ids, texts, chars in _chunks(batches):
        if stats and (size + chars > RANGE or len(stats) + len(ids) > DOCS):
            yield _postings(number, stats, links)
            number, size, stats, links = number + 1, 0, [], []
        found, doc, pair = align(texts, tokenizers)
        links.append(pair * DOCS + len(stats) + doc)
        stats += [dict(zip(_STATS.names, (i, *x), strict=True)) for i, x in zip(ids, found, strict=True)]
        size += chars
    if stats:
        yield _postings(number, stats, links)


def _documents_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a range hold each pair."""
    for batch in batches:
        for row in batch.to_pylist():
            pair, _, bits = _read_bitmap(row["planes"][0])
            pairs = np.cumsum(unpack(row["pairs"], np.int64))
            count = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), group_starts(pair)) if len(pair) else pairs
            yield pa.record_batch([pa.array(np.full(len(pairs), row["range"])), pa.array(pairs), pa.array(count)], ["range", "pair", "n"])


def _scores(index: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of a range with the counts of their pairs."""
    row = index.to_pylist()[0]
    order = np.argsort(counted.column("pair").to_numpy())
    count, best = (counted.column(x).to_numpy()[order] for x in ("count", "best"))
    total, n_best = np.zeros(len(row["docs"]), np.int64), np.zeros(len(row["docs"]), np.int64)
    for i, plane in enumerate(row["planes"]):
        pair, word, bits = _read_bitmap(plane)
        weight = 1 << max(0, i - 1)
        while len(bits):  # the lowest document of each word, then the next one
            lowest = bits & (~bits + np.uint64(1))
            doc = word * 64 + np.bitwise_count(lowest - np.uint64(1))
            np.add.at(total, doc, count[pair] * weight)
            np.add.at(n_best, doc, best[pair] * weight)
            bits ^= lowest
            left = bits != 0
            pair, word, bits = pair[left], word[left], bits[left]
    docs = pa.Table.from_pylist(row["docs"], pa.schema(list(_STATS)))
    columns = {x: docs.column(x) for x in docs.column_names} | {"n_best": pa.array(n_best), "count_sum": pa.array(total)}
    return pa.table({x.split()[0]: columns[x.split()[0]] for x in _RESULT.split(", ")})


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how common their links are.

    ``byte_level`` is a ``tokenizers`` file with a byte-level vocabulary (A), ``pieces`` a
    ``sentencepiece`` model (B).  ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are
    ignored and every row gives one.  Null and empty texts, and texts that a tokenizer
    changes, have no tokens: zeros and an empty digest.

    Returns ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``, the parts between bytes where
    both end a token; ``n_links``, the pairs of tokens that overlap; ``n_best``, the links that
    no other partner of their A id exceeds in documents; ``count_sum``, the documents of
    all links' pairs; ``groups_sha256``, a digest of the groups' ids.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = docs.mapInArrow(partial(_index, tokenizers=(byte_level, pieces)), _INDEX_DDL).checkpoint()
    found = index.select("range", "pairs", "planes").mapInArrow(_documents_of_pairs, "range long, pair long, n long")
    counted = found.select("range", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("count"))
    partners = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    a_id = F.expr(f"pair div {partners}")
    # One row for each id of A at most.
    highest = counted.groupBy(a_id.alias("a_id")).agg(F.max("count").alias("highest"))
    scored = (counted.join(F.broadcast(highest), a_id == F.col("a_id"))
              .select("range", "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    return index.groupBy("range").cogroup(scored.groupBy("range")).applyInArrow(_scores, _RESULT)


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between the tokens of a byte-level and a word-piece vocabulary, for every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))

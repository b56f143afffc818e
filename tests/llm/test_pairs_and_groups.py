"""Exact duplicates, tokenizer alignment and hard negatives against plain computations on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helpers import assert_same
from tickvault.llm import alignment, exact_duplicates, hard_negatives

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "a", "  a\t\n b ", "naïve café — 東京 🙂", "<s> plain <|endoftext|> text </s>", "a▁b", "\x00\x01",
             "x" * 5000, " " * 60_000 + "end", "The same words. " * 40, "The same words. " * 40]


def test_copies_of_a_text_form_a_group(docs):
    rows = [(1, "a"), (2, "A"), (3, "a"), (4, None), (5, ""), (6, "a "), (None, "a"), (7, "b"), (7, "b")]
    got = sorted(tuple(r)[:4] for r in exact_duplicates.exact_duplicates(docs(*rows)).collect())
    assert got == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True),
                   (7, 7, 2, True), (7, 7, 2, True)]


def test_texts_with_one_digest_stay_apart(docs):
    rows = [(i, "abc"[i % 3] * (1 + i % 2)) for i in range(40)]
    got = exact_duplicates.exact_duplicates(docs(*rows), digest=lambda text: F.length(text).cast("string").cast("binary"))
    want = {i: max(j for j, other in rows if other == text) for i, text in rows}
    assert {r.doc_id: r.keep_id for r in got.collect()} == want


def test_copies_match_reference_sql(spark, sf001):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert_same(exact_duplicates.duplicate_texts(spark, sf001).toPandas(), con.execute(exact_duplicates.DUPLICATE_TEXTS_SQL).df())


def plain_alignment(rows):
    """Both token lists of each text walked side by side, one pair at a time."""
    byte_level, pieces = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in printable)}

    def spans(tokens):
        at, out = 0, []
        for token, data in tokens:
            out.append((token, at, at + len(data)))
            at += len(data)
        return out

    links, shape = {}, {}
    for key, text in rows:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            links[key], shape[key] = [], (0, 0, 0, "")
            continue
        a, b, groups, i, j = spans(a), spans(b), [([], [])], 0, 0
        links[key] = []
        while i < len(a):
            links[key].append((a[i][0], b[j][0]))
            end = min(a[i][2], b[j][2])
            ends = a[i][2] == end, b[j][2] == end
            if ends[0]:
                groups[-1][0].append(str(a[i][0]))
                i += 1
            if ends[1]:
                groups[-1][1].append(str(b[j][0]))
                j += 1
            if all(ends):
                groups.append(([], []))
        line = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups[:-1])
        shape[key] = len(a), len(b), len(groups) - 1, hashlib.sha256(line.encode()).hexdigest()
    count = Counter(pair for own in links.values() for pair in set(own))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return {key: (key, *shape[key][:3], len(own), sum(count[x] == best[x[0]] for x in own), sum(count[x] for x in own), shape[key][3])
            for key, own in links.items()}


@pytest.mark.parametrize("limit", [1 << 23, 200])
def test_alignment_matches_plain_walk(docs, monkeypatch, limit):
    monkeypatch.setattr(alignment, "RANGE", limit)
    monkeypatch.setattr(alignment, "CHUNK", limit)
    rows = list(enumerate(ODD_TEXTS))
    got = alignment.align_tokenizers(docs(*rows), BYTE_LEVEL, PIECES).collect()
    assert {r.doc_id: tuple(r) for r in got} == plain_alignment(rows)


def test_alignment_of_no_documents(docs):
    assert alignment.align_tokenizers(docs((1, "x")).limit(0), BYTE_LEVEL, PIECES).collect() == []


def plain_negatives(rows, anchors):
    usable = [(i, y, [int(np.floor(256 * c)) for c in x]) for i, y, x in rows
              if i is not None and y is not None and x and all(c is not None and np.isfinite(c) for c in x)]
    out = []
    for i, label, x in usable:
        if i not in anchors:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(x, z, strict=True)), j, y) for j, y, z in usable if j != i))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, j) for n, j, y in scored if y != label and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 0.01, 2e6])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "PART", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    random.seed(3)
    rows = [(i, i % 3, [spread * random.gauss(0.3, 1) for _ in range(4)]) for i in range(300)]
    rows += [(i, 1, rows[7][2]) for i in range(300, 400)]  # many equal vectors of one label
    rows += [(400, None, [1.0] * 4), (401, 1, None), (402, 1, [1.0, None, 1.0, 1.0]), (403, 1, [float("nan")] * 4),
             (404, 1, [float("inf")] * 4), (405, 2, []), (None, 1, [1.0] * 4)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, part int")
    got = hard_negatives.hard_negatives(vectors, "vec_id % 20 = 0")
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, range(0, 400, 20))
    assert hard_negatives.hard_negatives(vectors.limit(0), "vec_id % 20 = 0").collect() == []


def test_boxes_that_cannot_count_are_skipped(monkeypatch):
    vectors = np.repeat(np.arange(64.0), 256)[:, None] * np.ones(3)
    tree = hard_negatives.Tree(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    opened = []
    products = hard_negatives._products
    monkeypatch.setattr(hard_negatives, "_products", lambda x, y: opened.append(1) or products(x, y))
    anchor = np.ones((1, 3))
    least, most = tree.bounds(anchor)
    search = hard_negatives.Search(-1, 0, True, np.array([-2 ** 63]), np.array([2 ** 63 - 1]), 5)
    assert sorted(x[0] for x in search.run(tree, anchor[0], least[0], most[0])[0]) == [189] * 5
    assert len(opened) == 1


@pytest.mark.parametrize("hot", [1e-4, 2.0])
def test_components_of_stars_chains_and_loops(spark, monkeypatch, hot):
    from tickvault.llm import components
    monkeypatch.setattr(components, "HOT", hot)
    edges = [(500, i) for i in range(501, 700)] + [(i, i + 1) for i in range(100)] + [(1000, 1001), (1001, 1002), (1002, 1000), (7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 500 if i >= 500 else 0 for i in [*range(500, 700), *range(101)]} | dict.fromkeys((1000, 1001, 1002), 1000)
    assert len(got) == 304

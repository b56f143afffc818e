"""Surroundings of a frequent line must spread over many triggers when repeated passages are searched."""

import random

import numpy as np
import pyarrow as pa

from tickvault.llm import repeats
from tickvault.llm.arrays import text_buffer

LINE = "all rights reserved by the owner"


def made_up_texts(n: int = 3000) -> list[str]:
    """Random letters around one line that all texts share; every tenth repeats a passage of the one before."""
    rng = random.Random(5)
    texts = []
    for i in range(n):
        before, after = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) for _ in range(2))
        texts.append(texts[-1][20:85] + after if i % 10 == 9 else before + LINE + after)
    return texts


def largest_group(texts: list[str], buckets: np.ndarray) -> int:
    """Most phrases that share a trigger, each distinct phrase once."""
    frequent = np.zeros(1 << repeats.BUCKET_BITS, bool)
    frequent[buckets] = True
    trigger, phrase, *_ = repeats.phrases(*text_buffer(pa.array(texts)), 50, frequent)
    distinct = np.unique(np.stack([trigger, phrase], 1), axis=0)
    return int(np.unique(distinct[:, 0], return_counts=True)[1].max())


def test_surroundings_of_a_frequent_line_spread(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    buckets = repeats.frequent_seeds(docs, 201, 50)
    assert 0 < len(buckets) < 100
    assert largest_group(texts, np.zeros(0, np.int64)) > 2000
    assert largest_group(texts, buckets) < 200


def test_frequent_seeds_change_no_result(spark):
    texts = made_up_texts(600)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(repeats.frequent_seeds(docs, 9, 50))
    seen: set[str] = set()
    expected = {}
    for i, text in enumerate(texts):
        parts = [text[at:at + 50] for at in range(len(text) - 49)]
        covered = {at + k for at, part in enumerate(parts) if part in seen for k in range(50)}
        expected[i] = "".join(c for at, c in enumerate(text) if at not in covered).encode()
        seen.update(parts)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected
    assert any(len(expected[i]) < len(text) for i, text in enumerate(texts))

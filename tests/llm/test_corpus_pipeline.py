"""The corpus pipeline on made-up tables with missing labels, clashing columns and very long texts."""

import os
import random
import time

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickvault.llm import leaks, personal, tokens, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SYLLABLES = "ka lo mi nu ra se to vi ben dol fur gim hap jet".split()


def prose(seed, n=60):
    random.seed(seed)
    return " ".join("".join(random.choices(SYLLABLES, k=2)) for _ in range(n))


def write(spark, folder, rows, labels=(), items=()):
    spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_clean_documents_stay_without_labels(spark, scratch):
    item = prose(900, 30)
    rows = [(i, prose(i)) for i in range(20)] + [(30, prose(3)), (31, prose(31) + " " + item), (32, "you worthless idiot"), (33, None), (34, "")]
    folder = write(spark, scratch, rows, items=[(1, item), (2, None)])
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {*range(20), 33, 34}


def test_own_columns_pass_unchanged(spark, scratch):
    folder = write(spark, scratch, [(1, prose(1)), (2, prose(2))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert sorted((r.doc_id, r.score) for r in docs.collect()) == [(1, 0.5), (2, 0.5)]


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [])).collect() == []


def test_scores_without_labels_are_shares():
    scores = toxicity.insults_only().scores(pa.array(["fine words", None, "what an idiot", ""]))
    assert (scores > 0.7).tolist() == [False, False, True, False] and ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("text", [" " * 2_000_000 + "end", "a" + "\n \t" * 40_000, "x" + " " * 60_000 + "<|endoftext|> y" + "　" * 50_001 + "z"])
def test_ids_of_very_long_blanks(text):
    assert tokens.byte_level_ids(TOKENIZER, text) == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_long_blanks_near_a_disguise_take_no_time():
    began = time.monotonic()
    assert personal.disguised_spans("one" + " " * 200_000 + "jan [at] example [dot] com", []) == [(200_003, 200_029, "email")]
    assert time.monotonic() - began < 1


def test_short_items_are_found_word_for_word():
    index = leaks.ItemIndex([(1, "Short item here"), (2, "The capital is Rome"), (3, " ")])
    texts = pa.array(["a short  Item\nhere", "short item hereby", None, "the capital is rome", "no capital is rome"])
    assert [(i, [x[0] for x in found]) for i, found in leaks._matches(texts, index, 0.8)] == [(0, [1]), (3, [2])]

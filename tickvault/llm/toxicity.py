"""Toxicity scores by weak supervision.

1. Words and word beginnings that labelled toxic documents share form lexicons; each
   lexicon and each pattern is a voter that marks a text or abstains.
2. A generative label model learns from the votes on all documents how often each
   voter marks toxic and clean texts, and how far voters repeat each other.
3. Its posterior labels train a linear classifier over the lexicons' single terms,
   which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.arrays import group_starts, read_table, text_buffer
from tickvault.session import shared_dir

#: Labelled documents that the lexicons and the classifier are fitted on, at most.
TRAINING_ROWS = 20_000
#: Terms of all lexicons together, at most.
TERMS = 4096
#: A term must be this unlikely in toxic documents by chance, as a natural logarithm, and this often toxic.
EVIDENCE, PRECISION = 9.0, 0.95
#: Word beginnings that are terms besides whole words, and the bytes of a word that are read, all in bytes.
PREFIXES, WORD = (4, 5, 6), 20
#: Lexicons for each kind of term.
LEXICONS = 3
#: Bytes of text handled at once.
CHUNK = 1 << 20

#: Common insults in English, German, French and Spanish; one voter of its own.
INSULTS = ("idiot moron stupid loser scum trash worthless pathetic disgusting imbecile "
           "dummkopf idioten arschloch abschaum versager connard imbécile salaud ordure pauvre-type "
           "idiota imbécil estúpido basura escoria").split()

_UPPER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
VOTERS = (len(PREFIXES) + 1) * LEXICONS + 3


def terms(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, where each starts, and its kind (0: whole word)."""
    letter = _LETTER[text]
    starts = np.flatnonzero(letter & ~np.r_[False, letter[:-1]])
    padded = np.r_[_UPPER[text], np.zeros(WORD, np.uint8)]
    value, alive, at = np.zeros(len(starts), np.uint64), np.arange(len(starts)), starts.copy()
    found = []
    for size in range(1, WORD + 1):
        read = padded[at]
        inside = _LETTER[read]
        alive, at, read = alive[inside], at[inside], read[inside]
        value[alive] = (value[alive] + read + np.uint64(1)) * _MULTIPLIER
        if size in PREFIXES:
            found.append((value[alive] ^ np.uint64(size), starts[alive], np.full(len(alive), PREFIXES.index(size) + 1)))
        at = at + 1
    found.append((value, starts, np.zeros(len(starts), np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _of_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, starts, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each term, per chunk of text."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
        for first, text, offsets in _chunks(batch.column(0)):
            term, start, kind = terms(text)
            doc = _of_text(start, offsets)
            order = np.lexsort((doc, term))
            order = order[group_starts(term[order], doc[order])]
            groups = group_starts(term[order])
            if len(groups):
                bad = np.add.reduceat(toxic[first + doc[order]].astype(np.int64), groups)
                size = np.diff(np.r_[groups, len(order)])
                yield pa.record_batch([pa.array(term[order[groups]].view(np.int64)), pa.array(kind[order[groups]]),
                                       pa.array(bad), pa.array(size - bad)], ["term", "kind", "toxic", "clean"])


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their voters, the label model's weights and the classifier's weights."""

    terms: np.ndarray
    voters: np.ndarray
    weights: np.ndarray | None = None
    bias: float = 0.0

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of text and lexicon term found in it, without repeats, and each text's votes as bits."""
        docs, found, votes = [], [], np.zeros(len(texts), np.int64)
        bits = np.zeros(1 << 16, bool)
        bits[(self.terms >> np.uint64(48)).astype(np.int64)] = True
        insults = np.unique(terms(np.frombuffer(" ".join(INSULTS).encode(), np.uint8))[0])
        bits[(insults >> np.uint64(48)).astype(np.int64)] = True
        for first, text, offsets in _chunks(texts):
            term, start, kind = terms(text)
            near = np.flatnonzero(bits[(term >> np.uint64(48)).astype(np.int64)])
            term, doc, kind = term[near], first + _of_text(start[near], offsets), kind[near]
            insult = np.isin(term, insults) & (kind == 0)
            np.bitwise_or.at(votes, doc[insult], 1 << (VOTERS - 3))
            at = np.minimum(np.searchsorted(self.terms, term), max(0, len(self.terms) - 1))
            known = self.terms[at] == term if len(self.terms) else np.zeros(len(at), bool)
            pairs = np.unique(np.stack([doc[known], at[known]]), axis=1)
            docs.append(pairs[0])
            found.append(pairs[1])
            np.bitwise_or.at(votes, pairs[0], 1 << self.voters[pairs[1]])
            # Two patterns: letters masked inside a word, and a row of exclamation marks.
            star, letter = text == 42, _LETTER[text]
            masked = np.flatnonzero(letter[:-2] & star[1:-1] & (letter | star)[2:])
            loud = np.flatnonzero((text[:-2] == 33) & (text[1:-1] == 33) & (text[2:] == 33))
            np.bitwise_or.at(votes, first + _of_text(masked, offsets), 1 << (VOTERS - 2))
            np.bitwise_or.at(votes, first + _of_text(loud, offsets), 1 << (VOTERS - 1))
        empty = [np.zeros(0, np.int64)]
        return np.concatenate(docs + empty), np.concatenate(found + empty), votes

    def scores(self, texts: pa.Array) -> np.ndarray:
        docs, found, votes = self.marks(texts)
        total = self.bias + np.bincount(docs, self.weights[found], len(texts))
        total += ((votes[:, None] >> np.arange(VOTERS)) & 1) @ self.weights[len(self.terms):]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _votes(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes, count = np.unique(model.marks(batch.column(0))[2], return_counts=True)
        yield pa.record_batch([pa.array(votes), pa.array(count)], ["votes", "n"])


def _marked(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Label, votes and lexicon terms of each labelled document; the texts stay where they are."""
    for batch in batches:
        docs, found, votes = model.marks(batch.column(0))
        order = np.argsort(docs, kind="stable")
        rows = np.split(found[order], np.searchsorted(docs[order], np.arange(1, len(batch)))) if len(batch) else []
        yield pa.record_batch([batch.column(1).cast(pa.int64()), pa.array(votes), pa.array(rows, pa.list_(pa.int64()))],
                              ["toxic", "votes", "terms"])


def label_model(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray, share: float) -> np.ndarray:
    """Posterior probability of label 1 for each pattern of votes.

    ``votes`` is a 0/1 matrix of the patterns that occur and ``counts`` how often each
    does.  ``labelled`` holds the counts of labelled clean and toxic documents by
    pattern; they fix which class is which.  Expectation maximisation learns how often
    each voter marks either class.  Voters that still agree within a class repeat each
    other, and share their weight.
    """
    toxic = labelled[1] + counts * share * 1e-3
    clean = labelled[0] + counts * (1 - share) * 1e-3
    posterior, voice = np.zeros(len(votes)), np.ones(votes.shape[1])
    for _ in range(30):
        rates = [(x @ votes + 0.5 * base) / (x.sum() + 1) for x, base in ((clean, 0.01), (toxic, 0.5))]
        rates = [np.clip(x, 1e-5, 1 - 1e-5) for x in rates]
        share = np.clip(toxic.sum() / (toxic.sum() + clean.sum()), 1e-3, 0.5)
        marked, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(share / (1 - share)) + (votes * marked + (1 - votes) * silent) @ voice
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        toxic, clean = labelled[1] + counts * posterior, labelled[0] + counts * (1 - posterior)
        apart = (votes - rates[1]) * np.sqrt(toxic)[:, None]
        together = apart.T @ apart
        scale = np.sqrt(np.diag(together)) + 1e-9
        voice = 1 / np.maximum(1, ((together / np.outer(scale, scale)) ** 2).sum(1))
    return posterior


def _classifier(docs: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features, by gradient steps with momentum."""
    weights, bias, speed = np.zeros(width), 0.0, np.zeros(width + 1)
    often = np.maximum(1, np.bincount(columns, minlength=width))
    for _ in range(1000):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(docs, weights[columns], len(labels)), -30, 30)))
        error = labels - score
        pull = np.bincount(columns, error[docs], width) / np.sqrt(often) - 0.001 * weights
        speed = 0.9 * speed + np.r_[pull * 0.05, error.sum() / np.sqrt(len(labels)) * 0.05]
        weights, bias = weights + speed[:-1], bias + speed[-1]
    return weights, float(bias)


def insults_only() -> ToxicityModel:
    """A model without lexicons: a common insult makes a text toxic, and nothing else does."""
    weights = np.zeros(VOTERS)
    weights[VOTERS - 3] = 8.0
    return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.int64), weights, bias=-4.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``TRAINING_ROWS`` labelled documents are used, taken by a hash of their id; the
    votes are counted over all documents.  Rows with null ids or labels are ignored.
    Without labelled documents of both kinds the model knows its own list of insults only.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    size = {x.toxic: x["count"] for x in sample.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        return insults_only()
    share = (bad + 1) / (bad + good + 10)
    counted = (sample.mapInArrow(_count_terms, "term long, kind long, toxic long, clean long")
               .groupBy("term", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    rows = (counted.where(F.col("toxic") * float(-np.log(share)) >= min(EVIDENCE, 3 * float(-np.log(share))))
            .where(F.col("toxic") >= PRECISION * (F.col("toxic") + F.col("clean")))
            .orderBy(F.desc("toxic"), "clean", "term").limit(TERMS).collect())
    known = np.array([x.term for x in rows], np.int64).view(np.uint64)
    order = np.argsort(known)
    known, kind = known[order], np.array([x.kind for x in rows], np.int64)[order]
    model = ToxicityModel(known, kind * LEXICONS + (known % np.uint64(LEXICONS)).astype(np.int64))

    # The number of vote patterns is bounded, however many documents there are.
    patterns = docs.select("text").mapInArrow(partial(_votes, model=model), "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    counts = {x.votes: x.n for x in patterns.collect()}
    marked = sample.mapInArrow(partial(_marked, model=model), "toxic long, votes long, terms array<long>").toArrow()
    toxic, votes = marked.column("toxic").to_numpy(), marked.column("votes").to_numpy()
    found = marked.column("terms").to_pylist()
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    term = np.array([x for row in found for x in row], np.int64)
    seen = np.unique(np.r_[np.array(list(counts), np.int64), votes])
    matrix = (seen[:, None] >> np.arange(VOTERS)) & 1
    labelled = np.stack([np.bincount(np.searchsorted(seen, votes[toxic == y]), minlength=len(seen)) for y in (0, 1)]).astype(float)
    posterior = label_model(matrix, np.array([counts.get(x, 0) for x in seen.tolist()], float), labelled, share)
    voted, voter = np.nonzero((votes[:, None] >> np.arange(VOTERS)) & 1)
    weights, bias = _classifier(np.r_[doc, voted], np.r_[term, voter + len(known)], posterior[np.searchsorted(seen, votes)],
                                len(known) + VOTERS)
    return replace(model, weights=weights, bias=bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(model.scores(batch.column("text")))], [*batch.schema.names, "score"])

    names = [x for x in docs.columns if x != "score"]
    docs = docs.select(*names)
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, score: float = 0.7) -> DataFrame:
    """The documents that score less than ``score``, with all their columns as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) < score))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str) -> F.Column:
    """Whether a document belongs to the third whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))

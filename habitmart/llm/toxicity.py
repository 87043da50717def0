"""Toxicity scores from subword bags and a linear softmax.

A word is the bag of its character n-grams, with marks for its start and end.  Every n-gram
has a vector; the mean of a phrase's vectors goes through a linear softmax, and both are
trained together.  A text's distinct words, in the order they first appear, make its phrases,
and the most toxic phrase gives the text's score, so an insult counts as much in a long text
as in a short one.  A misspelt or new form of an insult shares most of its n-grams with known
ones, so it scores like them.

Defined results: letter case doesn't matter; a null text, like one without letters, gets the
share of toxic rows in the sample as its score; every row is scored alone, so
repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.tables import texts_of, with_arrow_columns

#: Lengths of the character n-grams, and into how many buckets they are hashed.
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
#: Distinct words in a phrase, and words without any vector that each phrase's mean includes.
PHRASE_WORDS, BLANK_WORDS = 4, 4
#: N-grams in a smaller share of the sampled texts have no vector: they would only identify texts.
LEAST_TEXTS = 0.004
NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each bucket's vector times the softmax's difference; ``bias``: its constant."""

    weights: np.ndarray
    bias: float
    empty: float


def subword_buckets(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams inside the text's distinct words: buckets and phrases; and by what to divide each phrase."""
    words = dict.fromkeys(NO_LETTERS.sub(" ", text.lower()).split())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    plain = f" {' '.join(words)} "
    c = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    spaces = np.concatenate([[0], np.cumsum(c == 32)])
    found, phrases = [], []
    mixed = np.zeros(len(c), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        if len(c) < n:
            break
        mixed = mixed[: len(c) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + c[n - 1:] + np.uint64(n)
        if n in NGRAMS:
            # A space may be the first or the last character only: it marks a word's edge.
            word = spaces[1: len(c) - n + 2]
            inside = spaces[n - 1: len(c)] == word
            found.append(mixed[inside])
            phrases.append((word[inside] - 1) // PHRASE_WORDS)
    hashed = np.concatenate(found)
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    lengths = np.full(-(-len(words) // PHRASE_WORDS), PHRASE_WORDS + BLANK_WORDS)
    lengths[-1] -= -len(words) % PHRASE_WORDS
    return (hashed >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(phrases), lengths


def _phrases(text: str, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's known n-grams phrase by phrase, where each phrase starts and ends, and by what to divide it."""
    found, phrases, lengths = subword_buckets(text)
    found, phrases = found[known[found]], phrases[known[found]]
    order = np.argsort(phrases, kind="stable")
    starts = np.flatnonzero(np.diff(phrases[order], prepend=-1))  # phrases without known n-grams are left out
    return found[order].astype(np.int32), np.append(starts, len(found)), lengths[phrases[order][starts]]


def train(texts: list[str], toxic: list[int], dimensions: int = 4, steps: int = 550, batch: int = 64, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fits vectors and softmax together, by Adam on at least ``steps`` mini-batches.

    Each text takes part with the phrase that is its most toxic one at that moment.
    """
    counts = np.zeros(BUCKETS, np.int64)
    for text in texts:
        counts[np.unique(subword_buckets(text)[0])] += 1
    known = counts >= LEAST_TEXTS * len(texts)
    rows, labels = [], []
    for text, label in zip(texts, toxic):
        phrases = _phrases(text, known)
        if len(phrases[0]):
            rows.append(phrases)
            labels.append(label)
    share = float(np.clip(np.mean(toxic), 0.0, 1.0)) if len(toxic) else 0.0
    if len({*labels}) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))), share)
    y = np.array(labels)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32) * known[:, None]
    softmax = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.log(np.array([1 - y.mean(), y.mean()], np.float32))
    first = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    second = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    step = 0
    epochs = max(2, math.ceil(steps * batch / len(rows)))
    for epoch in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            weights = vectors @ (softmax[:, 1] - softmax[:, 0])
            picked, parts = [], []
            for buckets, starts, lengths in (rows[i] for i in chosen):
                most = int(np.argmax(np.add.reduceat(weights[buckets], starts[:-1]) / lengths))
                picked.append(buckets[starts[most]: starts[most + 1]])
                parts.append(1 / lengths[most])
            lengths = [len(b) for b in picked]
            buckets, shares = np.concatenate(picked), np.repeat(np.array(parts, np.float32), lengths)
            means = np.add.reduceat(vectors[buckets] * shares[:, None], np.cumsum([0, *lengths[:-1]]))
            logits = means @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(chosen)), y[chosen]] -= 1
            error = chance / len(chosen)
            back = np.repeat(error @ softmax.T, lengths, axis=0) * shares[:, None]
            touched, place = np.unique(buckets, return_inverse=True)
            slopes = np.stack([np.bincount(place, back[:, d], len(touched)) for d in range(dimensions)], axis=1)
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, (value, where, slope) in enumerate((
                (vectors, touched, slopes), (softmax, slice(None), means.T @ error), (bias, slice(None), error.sum(axis=0)))):
                first[k][where] = 0.9 * first[k][where] + 0.1 * slope
                second[k][where] = 0.999 * second[k][where] + 0.001 * slope**2
                value[where] -= pace * first[k][where] / (np.sqrt(second[k][where]) + 1e-8)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), share)


def score_text(model: ToxicityModel, text: str) -> float:
    found, phrases, lengths = subword_buckets(text)
    if not len(lengths):
        return model.empty
    most = (np.bincount(phrases, model.weights[found], len(lengths)) / lengths).max()
    return float(1 / (1 + np.exp(-np.clip(most + model.bias, -30, 30))))


def fit(documents: DataFrame, labels: DataFrame, toxic_rows: int = 2000, clean_rows: int = 3000, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fits on at most so many toxic and clean labelled keys, chosen by a hash of the key.

    Only those rows reach the driver.  Toxic texts are rare, so they are sampled more densely;
    a score is how likely a text is toxic among as many of either as in the sample.  A key
    that labels contradict each other on is left out, as is a key of several documents.
    """
    agreed = (
        labels.where(F.col(key).isNotNull() & F.col(toxic).isin(0, 1)).groupBy(key)
        .agg(F.min(toxic).alias("_toxic"), F.max(toxic).alias("_high")).where("_toxic = _high")
        .select(F.col(key).alias("_key"), "_toxic")
    )
    chosen = [agreed.where(F.col("_toxic") == value).orderBy(F.xxhash64("_key"), "_key").limit(rows) for value, rows in ((1, toxic_rows), (0, clean_rows))]
    found = (
        documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "_key")
        .groupBy("_key", "_toxic").agg(F.min("_text").alias("_text"), F.count(F.lit(1)).alias("_rows")).where("_rows = 1")
        .toPandas().sort_values("_key")
    )
    return train([x or "" for x in found["_text"]], [int(x) for x in found["_toxic"]])


def score(frame: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Adds how likely each text is toxic, from 0 to 1."""
    shared = frame.sparkSession.sparkContext.broadcast(model)
    column = frame.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([score_text(shared.value, x) for x in texts_of(batch.column(column))], pa.float64())]

    return with_arrow_columns(frame, [T.StructField(name, T.DoubleType())], compute)

"""Scoring documents for toxicity by the pieces of their words.

Every word is the average of the vectors of its character n-grams and of the word
itself; a document is the average of its words, and a linear softmax tells toxic
from clean documents. Vectors and softmax are trained together. A misspelt word
that was never seen still shares most n-grams with the word it stands for.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.tables import in_pieces

BUCKET_BITS = 18
SHORTEST, LONGEST = 3, 5
EDGES = re.compile(rb"^[^a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff]+$")


@dataclass(frozen=True)
class SubwordModel:
    """What each n-gram bucket adds to the log odds of being toxic, and the log odds of a text without words."""
    weights: np.ndarray
    bias: float


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the n-grams of all words and, for each, the position of its word.

    Punctuation around a word is left out; a word of punctuation alone still has its own bucket.
    """
    bounded = [b"<" + EDGES.sub(b"", w) + b">" for w in words]
    lengths = np.fromiter(map(len, bounded), np.int64, len(bounded))
    letters = np.frombuffer(b"".join(bounded), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    hashes, buckets, places = np.zeros(len(letters), np.uint64), [], []
    for size in range(1, LONGEST + 1):
        hashes = hashes * np.uint64(1_000_003) + np.roll(letters, 1 - size)
        if size >= SHORTEST:
            inside = left >= size
            buckets.append(hashes[inside] + np.uint64(size))
            places.append(word[inside])
    whole = pd.util.hash_array(np.array(bounded, dtype=object), categorize=False) if bounded else np.empty(0, np.uint64)
    buckets = np.concatenate([*buckets, whole]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int32), np.concatenate([*places, np.arange(len(words))])


def train(texts: list[str], toxic: np.ndarray, dimensions: int = 8, passes: int = 12,
          batch: int = 32, rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Fits vectors and softmax by stochastic gradient steps, each over ``batch`` texts, scaled per vector."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    vector_sums, softmax_sums, bias_sums = (
        np.full(shape, 1e-8, np.float32) for shape in (1 << BUCKET_BITS, softmax.shape, 2))
    labels = np.stack([1 - toxic, toxic], axis=1).astype(np.float32)
    order = random.permutation(len(texts))
    batches = [(labels[part], *text_features([texts[i] for i in part])) for part in
               (order[i : i + batch] for i in range(0, len(order), batch))]
    for done in range(passes):
        step = rate * (1 - done / passes)
        for i in random.permutation(len(batches)):
            wanted, used, cells, shares = batches[i]
            features = np.zeros(len(wanted) * len(used), np.float32)
            features[cells] = shares
            features = features.reshape(len(wanted), -1)
            mean = features @ vectors[used]
            logits = mean @ softmax + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = (chances / chances.sum(1, keepdims=True) - wanted) / len(wanted)
            for_vectors, for_softmax, for_bias = features.T @ (error @ softmax.T), mean.T @ error, error.sum(0)
            vector_sums[used] += (for_vectors**2).mean(1)
            vectors[used] -= step * for_vectors / np.sqrt(vector_sums[used])[:, None]
            softmax_sums += for_softmax**2
            softmax -= 0.1 * step * for_softmax / np.sqrt(softmax_sums)
            bias_sums += for_bias**2
            bias -= 0.1 * step * for_bias / np.sqrt(bias_sums)
    return SubwordModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that the texts use, and the share of each in a text: cells of a table by text and bucket, with values."""
    counts = [Counter(words_of(t)) for t in texts]
    numbers = {w: i for i, w in enumerate({w: None for c in counts for w in c})}
    buckets, word = subwords(list(numbers))
    used, buckets = np.unique(buckets, return_inverse=True)
    sizes = np.bincount(word, minlength=len(numbers))
    begins = np.r_[0, np.cumsum(sizes)]
    buckets = buckets[np.argsort(word, kind="stable")]
    cells, shares = [], []
    for text, count in enumerate(counts):
        ids = np.fromiter((numbers[w] for w in count), np.int64, len(count))
        share = np.fromiter(count.values(), float, len(count)) / max(1, count.total()) / sizes[ids]
        each = sizes[ids]
        stops = np.cumsum(each)
        at = np.repeat(begins[ids] - stops + each, each) + np.arange(each.sum())
        cells.append(text * len(used) + buckets[at])
        shares.append(np.repeat(share, each))
    table = np.bincount(np.concatenate(cells), np.concatenate(shares), len(texts) * len(used))
    cells = np.flatnonzero(table)
    return used, cells.astype(np.int32), table[cells].astype(np.float32)


def score_texts(model: SubwordModel, texts: list[str | None]) -> np.ndarray:
    """The probability of being toxic for each text; one without words has that of the training texts at large."""
    found = [words_of(t) for t in texts]
    codes, distinct = pd.factorize(np.array([w for words in found for w in words], dtype=object))
    buckets, word = subwords(list(distinct))
    each = np.bincount(word, model.weights[buckets], len(distinct)) / np.maximum(1, np.bincount(word, minlength=len(distinct)))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    text = np.repeat(np.arange(len(found)), sizes)
    mean = np.bincount(text, each[codes], len(found)) / np.maximum(1, sizes)
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_clean: int = 4000,
        longest_text: int = 100_000) -> SubwordModel:
    """Trains on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). The
    ``most_toxic`` and ``most_clean`` labels with the smallest hashed doc_id are drawn, and of these the
    texts of at most ``longest_text`` characters are learned from. Without labelled texts, every score is one half.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for toxic, most in ((0, most_clean), (1, most_toxic))]
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
              .where(F.length("text").between(1, longest_text)).orderBy("doc_id", "toxic").toPandas())
    if sample.empty:
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Per row of ``docs``: doc_id and ``score``, the probability from 0 to 1 that its text is toxic.

    Needs the columns ``doc_id`` and ``text``; others are ignored, whatever their names. A missing text counts
    as empty. Equal texts have equal scores; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = score_texts(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")

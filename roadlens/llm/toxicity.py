"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its character n-grams, each hashed to an embedding; their
mean goes through a two-class softmax.  Embeddings and softmax are trained
together in numpy on a bounded sample of labelled texts.  An unseen misspelling
still shares most n-grams, and so most of its vector, with the word it comes from.

Since everything after the lookup is linear, scoring needs one number per
n-gram bucket: its embedding's contribution to the log-odds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.blocks import lower_ascii, mix, runs, word_mask

register_pickle_by_value(sys.modules[__name__])

SIZES = (3, 4, 5)  # bytes per n-gram; a blank may only be its first or last byte
BUCKETS = 1 << 18
DIMENSIONS = 8
NEUTRAL = 100  # n-grams of no meaning added to every text, so that a few words alone decide little


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram of one run of texts, ignoring the case of A-Z."""
    mask = word_mask(data)
    text = np.where(mask, lower_ascii(data), 32).astype(np.uint64)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inner = np.concatenate([[0], np.cumsum(~mask)])
    buckets, rows = [], []
    for n in SIZES:
        count = len(text) - n + 1
        if count <= 0:
            continue
        key = np.full(count, n, np.uint64)
        for k in range(n):
            key = key * np.uint64(257) + text[k : k + count]
        at = np.flatnonzero((row[:count] == row[n - 1 :]) & (inner[n - 1 : n - 1 + count] == inner[1 : 1 + count]))
        buckets.append((mix(key[at]) >> np.uint64(46)).astype(np.int32))
        rows.append(row[at])
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(buckets), np.concatenate(rows)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, weight, first entry of each text): the distinct n-grams with their shares."""
    buckets, weights, firsts = [], [], [0]
    for first, end, data, offsets in runs(pa.array(texts, pa.large_string())):
        bucket, row = grams(data, offsets)
        keys, counts = np.unique(row.astype(np.int64) * BUCKETS + bucket, return_counts=True)
        owner = keys // BUCKETS
        totals = np.bincount(owner, counts, end - first)
        buckets.append(keys % BUCKETS)
        weights.append(counts / (totals[owner] + NEUTRAL))
        firsts.extend(firsts[-1] + np.cumsum(np.bincount(owner, minlength=end - first)))
    return np.concatenate(buckets), np.concatenate(weights), np.array(firsts)


def train(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 6, seed: int = 1) -> np.ndarray:
    """Log-odds contribution of each bucket, with the constant term at the end.

    ``prior`` is the share of label 1 among all labelled rows; the sample may
    hold another share, and the constant is moved to make up for that.
    """
    filled = np.array([len((t or "").strip()) >= 2 for t in texts], bool)
    texts, labels = [t for t, f in zip(texts, filled) if f], np.asarray(labels, float)[filled]
    out = np.zeros(BUCKETS + 1)
    out[-1] = np.log(prior / (1 - prior))
    if len(set(labels)) < 2:
        return out
    random = np.random.default_rng(seed)
    bucket, weight, firsts = _bags(texts)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, constant = random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    seen_e, seen_s, seen_c = np.full(BUCKETS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    target = np.stack([1 - labels, labels], 1)
    share = labels.mean()
    scale = 30.0  # rare words must be able to decide a long text, although they are averaged in
    for _ in range(max(epochs, 400 * 64 // len(texts))):  # few texts need more passes
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            spans = [np.arange(firsts[i], firsts[i + 1]) for i in batch]
            at, sizes = np.concatenate(spans), np.array([len(s) for s in spans])
            begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            b, w = bucket[at], (scale * weight[at])[:, None]
            mean = np.add.reduceat(embeddings[b] * w, begin)
            logits = mean @ softmax + constant
            logits -= logits.max(1, keepdims=True)
            chance = np.exp(logits)
            chance /= chance.sum(1, keepdims=True)
            error = (chance - target[batch]) / len(batch)
            slope = np.repeat(error @ softmax.T, sizes, 0) * w
            keys, where = np.unique(b, return_inverse=True)
            step = np.stack([np.bincount(where, slope[:, d], len(keys)) for d in range(DIMENSIONS)], 1)
            step += 1e-6 * embeddings[keys]
            seen_e[keys] += (step**2).mean(1)
            embeddings[keys] -= 0.2 * step / np.sqrt(seen_e[keys])[:, None]
            change = mean.T @ error
            seen_s += change**2
            softmax -= 0.1 * change / np.sqrt(seen_s)
            seen_c += error.sum(0) ** 2
            constant -= 0.1 * error.sum(0) / np.sqrt(seen_c)
    out[:-1] = scale * (embeddings @ (softmax[:, 1] - softmax[:, 0]))
    out[-1] = constant[1] - constant[0] + np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return out


def _score(model: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            for first, end, data, offsets in runs(batch.column("text")):
                bucket, row = grams(data, offsets)
                size = np.bincount(row, minlength=end - first) + NEUTRAL
                odds = np.bincount(row, weights[bucket], end - first) / size + weights[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(1 / (1 + np.exp(-odds)))],
                    ["doc_id", "score"],
                )

    return score


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 4500) -> np.ndarray:
    """Train on at most ``most_rows`` labelled texts, a third of them toxic where there are so many.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other
    rows are ignored).  Without rows of both labels the model is a constant.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)

    def some(label: int, most: int) -> DataFrame:
        return known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    # At most most_rows ids and labels, whatever the size of the tables.
    sample = some(1, most_rows // 3).unionByName(some(0, most_rows - most_rows // 3))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train([r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows]), prior)


def toxicity_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1, higher is likelier toxic) and predicted (1 from 0.5) of every row's whole text.

    NULL, empty and blank texts get the score of a text that says nothing:
    the share of toxic texts among the labelled ones, about.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(_score(weights), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

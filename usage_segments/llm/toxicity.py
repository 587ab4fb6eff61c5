"""Toxicity scores from subword-bag embeddings.

A word is the mean of the embeddings of its character n-grams, and a linear
softmax tells toxic words from others; embeddings and softmax are trained
together from small random numbers. A misspelt word is the mean of those n-grams
that training has seen, which are the ones that it shares with the word it
stands for. As labels mark texts, not words, training shares a text's error
among its words by how toxic they look, so that length does not dilute an insult.

A text is judged by its worst word and by its mean word; a logistic
regression on labelled texts kept back from training weighs the two, each class
counted as often as it occurs among all labels.

Training reads at most ``max_documents`` labelled texts of either class, in an
order that follows from the texts alone, and of each a stretch of up to
:data:`TRAINED` characters from any part of it; scoring reads everything.

Edge cases: null and empty texts, and all texts if one class has no label,
get the share of toxic texts among all labels; null labels teach nothing; rows
that repeat a ``doc_id`` are scored one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import held_out, map_batches, read, stretch
from usage_segments.llm.subwords import Vocabulary, parts, word_scores, words_of

BUCKETS = 1 << 20
#: Lengths of n-grams, marks of the word's ends included.
SIZES = (3, 4, 5, 6)
#: Parts in fewer training texts than this count as unseen.
LEAST_TEXTS = 3
TRAINED = 20_000


@dataclass
class Model:
    """``weights``: what each part adds to the log-odds of a word, and 1 if training has seen it."""

    weights: np.ndarray
    bias: float
    prior: float
    pooling: tuple[float, float] = (1.0, 0.0)


def untrained(prior: float) -> Model:
    return Model(np.zeros((BUCKETS, 2), np.float32), 0.0, prior)


def fit(texts: list[str], toxic: list[int], shares: tuple[float, float] | None = None, **training) -> Model:
    """Train on three of four labelled texts and place the threshold by the rest.

    ``shares``: of harmless and of toxic texts among all labels, if ``texts`` hold others.
    """
    target = np.asarray(toxic, float)
    own = (1 - target.mean(), target.mean()) if len(target) else (0.5, 0.5)
    shares = shares or own
    if not len(target) or target.min() == target.max():
        return untrained(shares[1])
    rest = np.zeros(len(target), bool)
    for kind in (0, 1):
        rest[np.flatnonzero(target == kind)[3::4]] = True
    if min(target[rest].sum(), (1 - target[rest]).sum()) < 5:
        rest[:] = False
    weights = fit_weights([t for t, r in zip(texts, rest) if not r], target[~rest], **training)
    chosen = rest if rest.any() else ~rest
    counted = np.where(target == 1, shares[1] / own[1], shares[0] / own[0])
    return calibrated(Model(weights, 0.0, shares[1]), [t for t, c in zip(texts, chosen) if c], target[chosen], counted[chosen])


def _seen_parts(words: list[bytes], word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts that enough texts hold: their buckets, and part and word of each use."""
    ids, owners = parts(words, BUCKETS, SIZES)
    held = np.unique(text * len(words) + word) % len(words)
    seen = np.bincount(ids, np.bincount(held, minlength=len(words))[owners], BUCKETS) >= LEAST_TEXTS
    buckets = np.flatnonzero(seen)
    number = np.cumsum(seen) - 1
    return buckets, number[ids[seen[ids]]], owners[seen[ids]]


def fit_weights(texts: list[str], target: np.ndarray, dimensions: int = 4, epochs: int = 30, batch: int = 128, rate: float = 0.05, sharpness: float = 1.0, seed: int = 7) -> np.ndarray:
    """Train embeddings and softmax together, a batch of texts at a time."""
    vocabulary = Vocabulary()
    numbers = [vocabulary.number(words_of(text)) for text in texts]
    sizes = np.array([len(n) for n in numbers])
    word, text = np.concatenate(numbers), np.repeat(np.arange(len(texts)), sizes)
    buckets, part, owner = _seen_parts(list(vocabulary), word, text)
    in_word = np.bincount(owner, minlength=len(vocabulary))
    first = np.cumsum(in_word) - in_word
    order = np.argsort(owner, kind="stable")
    part = part[order]
    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (len(buckets), dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, (2, dimensions)).astype(np.float32)
    bias, squares = 0.0, [np.full_like(embeddings, 1e-6), np.full_like(softmax, 1e-6), 1e-6]
    for epoch in range(epochs):
        for chosen in np.array_split(random.permutation(np.flatnonzero(sizes)), max(1, len(texts) // batch)):
            # Words of the batch, each with its run of parts.
            words, at = np.unique(np.concatenate([numbers[i] for i in chosen]), return_inverse=True)
            used = np.arange(in_word[words].sum()) + np.repeat(first[words] - np.cumsum(in_word[words]) + in_word[words], in_word[words])
            used, user = part[used], np.repeat(np.arange(len(words)), in_word[words])
            weight = 1 / np.maximum(in_word[words], 1)
            direction = softmax[1] - softmax[0]
            scores = np.bincount(user, (embeddings @ direction)[used], len(words)) * weight
            length = sizes[chosen]
            start = np.cumsum(length) - length
            document = np.repeat(np.arange(len(chosen)), length)
            logits = scores[at]
            share = np.exp(min(epoch, sharpness) * (logits - np.maximum.reduceat(logits, start)[document]))
            share /= np.add.reduceat(share, start)[document]
            pooled = np.add.reduceat(share * logits, start) + bias
            wrong = (1 / (1 + np.exp(-pooled)) - target[chosen]) * balance[chosen] / len(chosen)
            by_word = np.bincount(at, wrong[document] * share, len(words)) * weight
            by_part = np.bincount(used, by_word[user], len(buckets)).astype(np.float32)
            toward = by_part @ embeddings
            moved = np.flatnonzero(by_part)
            gradient = by_part[moved, None] * direction
            squares[0][moved] += gradient**2
            embeddings[moved] -= rate * gradient / np.sqrt(squares[0][moved])
            gradient = np.stack([-toward, toward])
            squares[1] += gradient**2
            softmax -= rate * gradient / np.sqrt(squares[1])
            squares[2] += wrong.sum() ** 2
            bias -= float(rate * wrong.sum() / np.sqrt(squares[2]))
    out = np.zeros((BUCKETS, 2), np.float32)
    out[buckets, 0] = embeddings @ (softmax[1] - softmax[0])
    out[buckets, 1] = 1
    return out


def evidence(model: Model, texts: list[str | None]) -> np.ndarray:
    """Log-odds of the worst and of the mean word of each text; NaN without words."""
    words = Vocabulary()
    numbers = [words.number(words_of(text)) for text in texts]
    scores, seen = word_scores(list(words), model.weights, SIZES).T
    scores = scores / np.maximum(seen, 1e-9)
    out = np.full((len(texts), 2), np.nan)
    for i, n in enumerate(numbers):
        if len(n):
            own = scores[n]
            out[i] = own.max(), own.mean()
    return out


def log_odds(model: Model, texts: list[str | None]) -> np.ndarray:
    return evidence(model, texts) @ np.array(model.pooling) + model.bias


def calibrated(model: Model, texts: list[str], target: np.ndarray, counted: np.ndarray) -> Model:
    """Weigh worst and mean word against each other by logistic regression.

    ``counted``: how many texts of all labels each text stands for.
    """
    found = evidence(model, texts)
    known = ~np.isnan(found[:, 0])
    found, target, counted = found[known], target[known], counted[known] / counted[known].sum()
    mean, spread = found.mean(axis=0), found.std(axis=0) + 1e-9
    x = np.column_stack([(found - mean) / spread, np.ones(len(found))])
    w = np.zeros(3)
    for _ in range(3000):
        w -= x.T @ (counted * (1 / (1 + np.exp(-(x @ w))) - target))
        w[:2] = np.maximum(w[:2], 0)  # neither may speak for a text
    pooling = w[:2] / spread
    return Model(model.weights, float(w[2] - pooling @ mean), model.prior, tuple(pooling))


def _scorer(model: Model):
    def work(ids, held, texts):
        odds = log_odds(model, texts)
        scores = np.where(np.isnan(odds), model.prior, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return ids, held, scores, (scores >= 0.5).astype(np.int32)

    return work


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 1500) -> Model:
    """Learn from labelled documents that are not held out."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out("doc_id"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    if not total:
        return untrained(0.5)
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(max_documents) for c in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = rows.select(stretch(F.lit(TRAINED), 5).alias("text"), "toxic").toPandas().sort_values(["text", "toxic"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), (counts.get(0, 0) / total, counts.get(1, 0) / total))


def score(docs: DataFrame, model: Model) -> DataFrame:
    fields = {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    return map_batches(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), fields, _scorer, model)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document to be toxic?"""
    docs = read(spark, base_dir, "documents")
    return score(docs, train(docs, read(spark, base_dir, "labels")))

"""Languages of words and texts by a linear-chain conditional random field.

Every word of a text gets a distribution over languages from its affixes,
n-grams and the word itself (a learned lexicon), and from its neighbours
through learned transitions, by the forward-backward algorithm. That labels
code-switched text word by word; a text's language is the one with the
largest share of its words.

The field is trained on runs of words from labelled texts of different
languages, spliced together so that switches can be learned. Training reads
at most ``max_documents`` texts a language in a seeded order, and of each a
stretch of up to :data:`TRAINED` characters from any part of it; prediction
reads everything, in chains of up to :data:`CHAIN` words.

Edge cases: null texts and texts without a letter are ``und`` with score 0;
ties go to the first language in alphabetical order; null languages teach
nothing; without any labelled text all texts are ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usage_segments.llm.common import held_out, map_batches, read, stretch
from usage_segments.llm.subwords import Vocabulary, averages, parts, word_scores, words_of

BUCKETS = 1 << 16
CHAIN = 64
TRAINED = 1400
RUN = 16
LETTER = regex.compile(r"\p{L}")


@dataclass
class Field:
    """``parts``: score of each part for each language; ``moves``: of each transition."""

    languages: list[str]
    parts: np.ndarray
    moves: np.ndarray


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain, place, language) at once.

    Returns each word's distribution and the expected count of each
    transition. Places beyond a chain's length get no weight.
    """
    n, places, k = scores.shape
    emitted = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    live = np.arange(places)[None, :] < lengths[:, None]
    forward = np.empty((places, n, k))
    forward[0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        a = (forward[t - 1] @ step) * emitted[:, t]
        forward[t] = a / a.sum(axis=1, keepdims=True)
    backward = np.ones((n, k))
    out = np.empty((places, n, k))
    transitions = np.zeros((k, k))
    for t in range(places - 1, -1, -1):
        both = forward[t] * backward
        out[t] = both / both.sum(axis=1, keepdims=True)
        if t:
            b = emitted[:, t] * backward
            b /= b.sum(axis=1, keepdims=True)
            before = b @ step.T
            scale = np.where(live[:, t], 1 / (forward[t - 1] * before).sum(axis=1), 0.0)
            transitions += ((forward[t - 1] * scale[:, None]).T @ b) * step
            backward = np.where(live[:, t, None], before, 1.0)
    return out.transpose(1, 0, 2), transitions


def fit(texts: list[str], languages: list[str], steps: int = 40, seed: int = 3) -> Field:
    """Train the field on labelled texts."""
    names = sorted(set(languages))
    words, runs = Vocabulary(), []
    for text, language in zip(texts, languages):
        numbers = words.number(words_of(text))
        runs += [(numbers[i : i + RUN], names.index(language)) for i in range(0, len(numbers), RUN)]
    k = len(names)
    if k < 2 or not runs:
        return Field(names, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    random = np.random.default_rng(seed)
    #: A third of the runs keep their order, and so their neighbours' language.
    order = np.arange(len(runs))
    moved = random.random(len(runs)) > 0.33
    order[moved] = random.permutation(order[moved])
    token = np.concatenate([runs[i][0] for i in order])
    truth = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in order])
    n = max(1, len(token) // CHAIN)
    size = min(CHAIN, len(token))
    token, truth = token[: n * size].reshape(n, size), truth[: n * size].reshape(n, size)

    ids, owners = parts(list(words), BUCKETS)
    per_word = np.maximum(np.bincount(owners, minlength=len(words)), 1)
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
    right = np.eye(k)[truth]
    weights, moves = np.zeros((BUCKETS, k)), np.zeros((k, k))
    squares, move_squares = np.full((BUCKETS, k), 1e-10), np.full((k, k), 1e-10)
    lengths = np.full(n, size)
    for _ in range(steps):
        scores = np.stack([averages(weights[:, c], ids, owners, len(words)) for c in range(k)], axis=1)
        expected, transitions = marginals(scores[token], moves, lengths)
        wrong = (expected - right) / token.size
        for c in range(k):
            by_word = np.bincount(token.ravel(), wrong[:, :, c].ravel(), len(words)) / per_word
            gradient = np.bincount(ids, by_word[owners], BUCKETS)
            squares[:, c] += gradient**2
            weights[:, c] -= 0.8 * gradient / np.sqrt(squares[:, c])
        gradient = (transitions - seen) / token.size + 1e-4 * moves
        move_squares += gradient**2
        moves -= 0.3 * gradient / np.sqrt(move_squares)
    return Field(names, weights.astype(np.float32), moves)


def word_distributions(field: Field, texts: list[str | None]) -> list[np.ndarray]:
    """Per text, the distribution over languages of each of its words."""
    k = len(field.languages)
    words = Vocabulary()
    numbers = [words.number(words_of(text)) for text in texts]
    if not words or not k:
        return [np.zeros((len(n), k)) for n in numbers]
    scores = word_scores(list(words), field.parts)
    chains = [n[i : i + CHAIN] for n in numbers for i in range(0, len(n), CHAIN)]
    lengths = np.fromiter(map(len, chains), np.int64, len(chains))
    token = np.concatenate(chains)
    starts = np.cumsum(lengths) - lengths
    out = np.empty((len(token), k), np.float32)
    by_length = np.argsort(lengths, kind="stable")
    for at in range(0, len(chains), 4096):
        block = by_length[at : at + 4096]
        places = np.arange(lengths[block].max())[None, :]
        inside = places < lengths[block][:, None]
        where = np.where(inside, starts[block][:, None] + places, 0)
        found, _ = marginals(scores[token[where]], field.moves, lengths[block])
        out[where[inside]] = found[inside]
    ends = np.cumsum([len(n) for n in numbers])
    return np.split(out, ends[:-1])


def _labeller(field: Field):
    names = np.array(field.languages)

    def work(ids, held, texts):
        languages, scores, switched = [], [], []
        for text, found in zip(texts, word_distributions(field, texts)):
            if not len(names) or not text or not LETTER.search(text):
                languages.append("und")
                scores.append(0.0)
                switched.append(0)
                continue
            share = found.mean(axis=0)
            best = int(share.argmax())
            languages.append(str(names[best]))
            scores.append(float(min(1.0, share[best])))
            switched.append(int((found.argmax(axis=1) != best).sum()))
        return ids, held, languages, scores, switched

    return work


def train(docs: DataFrame, max_documents: int = 300) -> Field:
    """Learn from labelled documents that are not held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    order = F.xxhash64(F.lit(3), "doc_id")
    per_language = Window.partitionBy("lang").orderBy(order, "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(per_language)).where(F.col("place") <= max_documents)
    chosen = F.broadcast(chosen.select("doc_id", "lang").distinct())
    text = stretch(F.lit(TRAINED), 3).alias("text")
    rows = known.select("doc_id", "lang", text).join(chosen, ["doc_id", "lang"]).orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, field: Field) -> DataFrame:
    """Language, its share of the words, and the number of words in others."""
    fields = {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double", "n_other_words": "bigint"}
    return map_batches(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), fields, _labeller, field)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which language is each document in?"""
    docs = read(spark, base_dir, "documents")
    return identify(docs, train(docs))

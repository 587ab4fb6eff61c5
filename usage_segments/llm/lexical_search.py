"""Documents ranked for each of a set of questions, without an index.

An automaton (Aho and Corasick, "Efficient string matching", 1975) of all the
questions' terms, each guarded by word boundaries, is sent to every task and
counts terms straight from the texts in one scan. Which questions hold a term
is known per term, so a document's counts turn into its scores for all
questions at once. Scores weigh rare terms higher, let repeats count less and
less, and correct for the length of the document; all but the weights is
integer arithmetic, so a ranking is the same on every cluster.

Questions are taken in parts of at most :data:`PART_BYTES`, one scan each, so
that what is sent to the tasks is bounded however many there are. A task keeps
the best documents per question only.

Edge cases: a null text, or one without a term, matches nothing and counts
for no statistic; a document without ``doc_id`` counts for the statistics but
is never returned; rows that share a ``doc_id`` are documents of their own;
questions without a term get no rows; equal question rows are one question;
equal scores are ranked by ``doc_id``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usage_segments.llm.common import map_batches, read, saved

#: Terms are runs of ASCII letters and digits and of all other characters above ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
FOLDED = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i > 127 else 32 for i in range(256))
#: Text of questions that one scan looks for.
PART_BYTES = 16 << 20
#: Scores that a task holds at a time.
SCORES = 1 << 22


def folded(text: str | None) -> bytes:
    """The text's terms in lower case, with blanks for all that divides them."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED)


@dataclass
class Questions:
    """The questions' terms, and per term the questions that hold it."""

    ids: list[int]
    terms: list[bytes] = field(default_factory=list)
    starts: np.ndarray | None = None
    holders: np.ndarray | None = None
    repeats: np.ndarray | None = None

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None]) -> Questions:
        by_term: dict[bytes, list[tuple[int, int]]] = {}
        for number, text in enumerate(texts):
            for term, n in Counter(TERM.findall(folded(text))).items():
                by_term.setdefault(term, []).append((number, n))
        pairs = np.array([pair for holders in by_term.values() for pair in holders], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, by_term.values())])
        return cls(ids, list(by_term), starts, pairs[:, 0], pairs[:, 1])


def automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def _counter(terms: list[bytes]):
    words = automaton(terms)
    second = itemgetter(1)

    def work(ids, texts):
        sizes, found, counts = [], [], []
        for text in texts:
            blanked = folded(text)
            sizes.append(len(blanked.split()))
            seen = Counter(map(second, words.iter(f" {blanked.decode('latin-1')} "))) if terms else {}
            found.append(list(seen))
            counts.append(list(seen.values()))
        return ids, sizes, found, counts

    return work


def _frequencies(n_terms: int):
    """Documents, terms in them, and documents per term of the rows that a task reads."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            total[:2] += (sizes > 0).sum(), sizes.sum()
            total[2:] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    return run


class Best:
    """The ``top`` best documents per question so far."""

    def __init__(self, n_questions: int, top: int):
        self.top = top
        self.rows = np.empty((3, 0), np.int64)
        self.least = np.ones(n_questions, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores``: one row per document, one column per question."""
        doc, question = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [question, docs[doc], scores[doc, question]]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[2]


def _ranker(questions: Questions, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    holders = np.diff(questions.starts)

    def scores(sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        length = 75 + 25 * sizes * n_docs // max(1, n_terms)
        part = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
        copies = holders[term]
        pair = np.arange(copies.sum()) + np.repeat(questions.starts[term] - np.cumsum(copies) + copies, copies)
        out = np.zeros(len(sizes) * len(questions.ids), np.int64)
        np.add.at(out, np.repeat(doc * len(questions.ids), copies) + questions.holders[pair], np.repeat(part, copies) * questions.repeats[pair])
        return out.reshape(len(sizes), len(questions.ids))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(questions.ids), top)
        step = max(1, min(512, SCORES // max(1, len(questions.ids))))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                ids, sizes, terms, counts = batch.slice(start, step).columns
                doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                found = scores(sizes.to_numpy(), doc, terms.flatten().to_numpy(), counts.flatten().to_numpy())
                best.add(ids.to_numpy(), found)
        question, docs, score = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (question, docs, score)], names=["question", "doc_id", "score"])

    return run


def rank_part(docs: DataFrame, questions: Questions, top: int) -> DataFrame:
    """``question`` (its number), ``rank``, ``doc_id`` and ``score``."""
    fields = {"doc_id": "bigint", "n": "bigint", "terms": "array<int>", "counts": "array<bigint>"}
    counted = saved(map_batches(docs.select("doc_id", "text"), fields, _counter, questions.terms), "term-counts")
    sums = counted.select("n", "terms").mapInArrow(_frequencies(len(questions.terms)), "at bigint, n bigint")
    found = np.zeros(len(questions.terms) + 2, np.int64)
    for row in sums.groupBy("at").agg(F.sum("n").alias("n")).collect():  # a row per term of the part
        found[row["at"]] = row["n"]
    n_docs, n_terms, *held = found.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)

    named = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    best = named.mapInArrow(_ranker(questions, weights, n_docs, n_terms, top), "question bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents for each of ``items`` (``item_id``, ``text``)."""
    items = saved(items.select("item_id", "text").distinct(), "questions")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        if not rows and found is not None:
            continue
        questions = Questions.of([r["item_id"] for r in rows], [r["text"] for r in rows])
        numbers = docs.sparkSession.createDataFrame(list(enumerate(questions.ids)), "question bigint, item_id bigint")
        ranked = rank_part(docs, questions, top).join(F.broadcast(numbers), "question").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents match each benchmark question best?"""
    return search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))

"""Benchmark decontamination that also catches re-parameterised questions.

Texts become templates: numbers, names and units turn into typed
placeholders, other words are lower-cased and stripped of punctuation. Every
capitalised word but a function word counts as a name, wherever it stands, and
a name of several words is one placeholder. A document's windows of :data:`WIDTH` template words are joined with those of
the benchmark by hash. Matches of one alignment of an item with a document
must then fill the slots consistently: a value that the item repeats must be
one value in the document too, the one it has in most windows. Windows with
another value don't count, unless they keep the item's own values. A document is contaminated if consistent
windows cover at least ``coverage`` of an item.

Template windows of the benchmark are sent to the tasks in blocks of at most
:data:`BLOCK` hashes (8 MB), so a benchmark of any size is searched whole;
only windows that occur in the benchmark leave a task.

Edge cases: null and empty texts match nothing; windows of placeholders alone
match only with equal values; an item shorter than a window
is one window of its own length, looked for at that length; items with equal
text are all reported; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import map_batches, read, saved

WIDTH = 8
BLOCK = 1_000_000
#: Words kept by a task between batches.
REMEMBERED = 100_000
EDGES = b".,;:!?\"'()[]{}*%$&#|<>"
NUMBER = re.compile(rb"[+-]?\d[\d.,:/]*(?:st|nd|rd|th)?$")
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb oz ml cl l s sec min h hr hrs day days week weeks month months year years "
    "usd eur gbp dollars euros pounds cents percent degrees meters metres kilometers kilometres miles grams "
    "kilograms liters litres hours minutes seconds".split()
)
#: Words that are no names though a sentence may begin with them.
FUNCTION_WORDS = frozenset(
    "a an the this that these those there here it he she they we you i his her its their our your my what which who whom whose when where "
    "why how is are was were be do does did can could will would shall should must has have had if then than as so and or but not no each "
    "every all some any both either neither on at by for from to of with without after before during between into over under about while "
    "since because let find calculate compute determine given suppose write name explain choose describe "
    "der die das ein eine und oder wenn wie was wer wo wann warum ist sind hat haben er sie es wir im am zu von mit für auf nach welche "
    "welcher welches wieviel le la les un une des du et ou si quel quelle quels quelles combien qui que quand où pourquoi est sont il elle "
    "ils elles nous dans sur avec pour el los las una unos y o qué cuál cuánto cuántos cuántas cuándo dónde quién cómo es son en con para".split()
)
#: After these a full stop does not end a name.
TITLES = frozenset("mr mrs ms dr prof st sr sra mme mlle".split())
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = (np.uint64(xxhash.xxh3_64_intdigest(kind)) for kind in ("number", "unit", "name"))
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """Template code of a word: (hash as plain word, slot kind, ends a name).

    Kinds: 0 plain, 1 number, 2 unit, 3 name. Codes are packed so that a batch needs one lookup a word.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bare = word.strip(EDGES)
        text = bare.decode("utf-8", "replace")
        low = text.lower()
        kind = 1 if NUMBER.match(bare) else 2 if low in UNITS else 3 if text[:1].isupper() and low not in FUNCTION_WORDS else 0
        ends = word[-1:] in EDGES and not (word[-1:] == b"." and (len(text) == 1 or low in TITLES))
        code = xxhash.xxh3_64_intdigest(low) & ~7 | kind | (4 if ends else 0)
        self[word] = code
        return code


def template(words: list[bytes], codes: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every template word, hash of its value if it is a slot (else 0), and its first word."""
    packed = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind = packed & np.uint64(3)
    goes_on = np.zeros(len(words), bool)
    goes_on[1:] = (kind[1:] == 3) & (kind[:-1] == 3) & ((packed[:-1] & np.uint64(4)) == 0)
    first = np.flatnonzero(~goes_on)
    plain = packed & ~np.uint64(7)
    values = np.add.reduceat(plain, first) | np.uint64(1) if len(words) else plain
    out, kind = plain[first], kind[first]
    for number, slot in enumerate((NUMBER_SLOT, UNIT_SLOT, NAME_SLOT), 1):
        out[kind == number] = slot
    return out, np.where(kind > 0, values, np.uint64(0)), first


def windows(hashes: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` template words; slots alone are told apart by their values."""
    out = _windows(hashes, width)
    if len(out):
        slots = np.concatenate([[0], np.cumsum(values > 0)])
        bare = slots[width:] - slots[:-width] == width
        if bare.any():
            out[bare] = _windows(values, width)[bare]
    return out


def _windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _slots(words: list[bytes], values: np.ndarray, first: np.ndarray, at: int, width: int) -> list[str]:
    ends = [*first[at + 1 : at + width + 1], len(words)]
    filled = [b" ".join(w.strip(EDGES) for w in words[first[i] : ends[i - at]]) for i in range(at, at + width) if values[i]]
    return [value.decode("utf-8", "replace") for value in filled]


def _item_windows():
    codes = Words()

    def work(ids, texts):
        out = [], [], [], [], [], []
        for item, text in zip(ids, texts):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            hashes, values, first = template(words, codes)
            width = min(WIDTH, len(hashes))
            found = windows(hashes, values, width) if width else []
            for at, h in enumerate(found):
                for column, value in zip(out, (item, int(h), at, width, len(found), _slots(words, values, first, at, width))):
                    column.append(value)
        return out

    return work


def _matches(wanted: dict[int, np.ndarray]):
    codes = Words()

    def work(ids, texts):
        out = [], [], [], []
        for doc, text in zip(ids, texts):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            if not words:
                continue
            hashes, values, first = template(words, codes)
            for width, sought in wanted.items():
                found = windows(hashes, values, width)
                near = np.minimum(np.searchsorted(sought, found), len(sought) - 1)
                for at in np.flatnonzero(sought[near] == found).tolist():
                    for column, value in zip(out, (doc, int(found[at]), at, _slots(words, values, first, at, width))):
                        column.append(value)
        return out

    return work


def _consistent():
    """The places of an alignment whose windows fill the slots as most others do, or as the item does."""

    def work(docs, items, totals, alignments):
        kept = []
        for found in alignments:
            filled = [(w["item_at"], list(zip(w["item_slots"], w["doc_slots"]))) for w in found]
            counts = Counter(pair for _, pairs in filled for pair in set(pairs))
            usual = dict(sorted(counts, key=lambda pair: (counts[pair], pair)))  # the last of a value stays
            kept.append(sorted({at for at, pairs in filled if all(a == b or usual[a] == b for a, b in pairs)}))
        return docs, items, totals, kept

    return work


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``covered`` share of every item that a document holds."""
    fields = {"item_id": "bigint", "hash": "bigint", "item_at": "int", "width": "int", "n_windows": "int", "item_slots": "array<string>"}
    items = saved(map_batches(benchmark.select("item_id", "text").distinct(), fields, _item_windows), "benchmark-windows")
    sought = items.select("width", "hash").distinct()
    blocks = -(-sought.count() // BLOCK)
    hits = None
    for block in range(blocks):
        part = sought.where(F.pmod("hash", F.lit(blocks)) == block).toPandas()
        wanted = {int(w): np.sort(g.to_numpy(np.int64)) for w, g in part.groupby("width")["hash"]}
        found = map_batches(
            docs.select("doc_id", "text"),
            {"doc_id": "bigint", "hash": "bigint", "doc_at": "int", "doc_slots": "array<string>"},
            _matches,
            wanted,
        )
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.select("doc_id", F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("double").alias("covered")).where("false")

    aligned = (
        hits.join(items, "hash")
        .groupBy("doc_id", "item_id", "n_windows", (F.col("doc_at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set(F.struct("item_at", "item_slots", "doc_slots")).alias("found"))
        .select("doc_id", "item_id", "n_windows", "found")
    )
    fields = {"doc_id": "bigint", "item_id": "bigint", "n_windows": "int", "places": "array<int>"}
    return (
        map_batches(aligned, fields, _consistent)
        .groupBy("doc_id", "item_id", "n_windows")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"))
        .select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("covered"))
        .where(F.col("covered") >= coverage)
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """The documents, as they are, that hold no item of the benchmark."""
    found = saved(contaminated(docs, benchmark, coverage).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions, re-parameterised ones included?"""
    return contaminated(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))

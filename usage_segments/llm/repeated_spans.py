"""Removal of long byte strings that occur more than once in a corpus.

Suffix order finds repeats, but the order of a whole corpus is one sequence.
Here content cuts it into strings that can be ordered apart: each window of
:data:`WINDOW` bytes belongs to its anchor, the :data:`GRAM` bytes in it with
the smallest hash, so equal windows have equal anchors at equal places. The
windows of one anchor form a piece of at most ``2 * WINDOW`` bytes.

* An anchor that occurs once holds no repeat, and pieces that are equal are
  repeats as a whole. That settles almost all text by hashes alone.
* The other pieces, around the ends of repeated passages, are lined up at
  their anchors and ordered column by column: every round puts one symbol of
  each piece in front of its suffix, updating the collection's
  Burrows-Wheeler order and the common prefixes of neighbours. A window whose
  common prefix with a neighbour reaches :data:`WINDOW` occurs twice.
* An anchor shared by more pieces than a task should order has the hashes of
  its windows counted across the cluster instead.

Edge cases: null and empty texts, and texts shorter than a window, lose
nothing; of equal rows, each counts as an occurrence; rows need distinct
``doc_id`` for their texts to be told apart, and rows without one are kept whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import map_batches, map_groups, read, saved

WINDOW = 200
GRAM = 32
#: Places of an anchor in a window.
PLACES = WINDOW - GRAM + 1
#: Texts are hashed in stretches whose places fit 16 bits.
STRETCH = 60_000
GROUP_PIECES = 50_000
_random = np.random.default_rng(23)
LETTERS = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
LOW = np.uint64(0xFFFF)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor's place and anchor's hash of every piece."""
    out = []
    for begin in range(0, max(0, len(raw) - WINDOW + 1), STRETCH):
        part = np.frombuffer(raw, np.uint8, min(STRETCH + WINDOW - 1, len(raw) - begin), begin)
        if len(part) < WINDOW:
            break
        h, width = LETTERS[part], 1
        for factor in FACTORS:
            if width == GRAM:
                break
            h = h[:-width] * factor + h[width:]
            h ^= h >> np.uint64(29)
            width *= 2
        h = h * FACTORS[7]
        lowest, width = (h & ~LOW) | np.arange(len(h), dtype=np.uint64), 1
        while 2 * width <= PLACES:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if width < PLACES:
            lowest = np.minimum(lowest[: width - PLACES], lowest[PLACES - width :])
        anchor = (lowest & LOW).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        anchor = anchor[start]
        out.append((start + begin, np.diff(start, append=len(lowest)), anchor + begin, h[anchor].view(np.int64)))
    if not out:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(c) for c in zip(*out))


def _cut():
    def work(ids, texts):
        out = [[], [], [], [], [], []]
        for doc, text in zip(ids, texts):
            raw = _bytes(text)
            start, count, anchor, key = pieces(raw)
            content = np.fromiter(
                (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(start.tolist(), (start + count + WINDOW - 1).tolist())), np.uint64, len(start)
            )
            for column, value in zip(out, (np.full(len(start), doc, np.int64), start, count, anchor - start, key, content.view(np.int64))):
                column.append(value)
        return [np.concatenate(c) for c in out]

    return work


def _fetch():
    def work(ids, wanted, texts):
        out = [], [], [], [], []
        for doc, rows, text in zip(ids, wanted, texts):
            raw = _bytes(text)
            for row in rows:
                piece = raw[row["start"] : row["start"] + row["n"] + WINDOW - 1]
                for column, value in zip(out, (row["key"], doc, row["start"], row["left"], piece)):
                    column.append(value)
        return out

    return work


def repeated_windows(strings: list[bytes], left: np.ndarray) -> np.ndarray:
    """Which windows of anchored strings occur in another of them, as (string, first byte).

    ``left`` is the place of the anchor in each string. Columns are inserted
    from the last to the first; ``order`` is the order of the suffixes that
    begin at the current column, ``common`` the common prefix of each with the
    one before it.
    """
    n = len(strings)
    sizes = np.fromiter(map(len, strings), np.int64, n)
    begin = PLACES - 1 - left
    columns = np.full((int((begin + sizes).max()), n), 255, np.uint8)  # a byte that UTF-8 never has
    row = np.repeat(np.arange(n), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[place + begin[row], row] = np.frombuffer(b"".join(strings), np.uint8)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    found = []
    for c in range(len(columns) - 1, -1, -1):
        symbol = columns[c][order]
        step = np.argsort(symbol, kind="stable")
        order = order[step]
        between = np.empty(2 * n - 2, np.int64)
        between[0::2], between[1::2] = step[:-1] + 1, step[1:] + 1
        same = symbol[step[1:]] == symbol[step[:-1]]
        lowest = np.minimum.reduceat(common, between)[0::2] if n > 1 else common[:0]
        common = np.zeros(n + 1, np.int32)
        common[1:n] = np.where(same, lowest + 1, 0)
        if c < PLACES:
            again = np.maximum(common[:n], common[1:]) >= WINDOW
            hit = order[again]
            hit = hit[(c >= begin[hit]) & (c + WINDOW <= begin[hit] + sizes[hit])]
            found.append(np.stack([hit, c - begin[hit]]))
    return np.concatenate(found, axis=1)


def _order(keys, docs, starts, left, strings):
    """Repeated windows of whole anchor groups, as runs of window starts."""
    row, place = repeated_windows(strings.to_pylist(), left.to_numpy().astype(np.int64))
    sort = np.lexsort((place, row))
    row, place = row[sort], place[sort]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-9) != 1))
    return docs.to_numpy()[row[first]], starts.to_numpy()[row[first]] + place[first], np.diff(first, append=len(row))


def _window_hashes():
    def work(docs, starts, strings):
        out = [], [], []
        for doc, start, string in zip(docs, starts, strings):
            for i in range(len(string) - WINDOW + 1):
                for column, value in zip(out, (doc, start + i, xxhash.xxh3_128_digest(string[i : i + WINDOW]))):
                    column.append(value)
        return out

    return work


def repeated_runs(docs: DataFrame, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: runs of windows that occur more than once."""
    fields = {"doc_id": "bigint", "start": "bigint", "n": "int", "left": "int", "key": "bigint", "content": "bigint"}
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    cut = saved(map_batches(texts, fields, _cut), "pieces")
    keys = cut.groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1").select("key")
    often = saved(cut.join(keys, "key"), "often")

    contents = often.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "n", "left")).alias("one"))
    contents = saved(contents, "contents")
    whole = often.join(contents.where("copies > 1").select("key", "content"), ["key", "content"], "left_semi")
    whole = whole.select("doc_id", "start", "n")

    kinds = contents.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    ragged = contents.join(kinds, "key").select("key", "one.*")
    wanted = ragged.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n", "left")).alias("wanted"))
    fields = {"key": "bigint", "doc_id": "bigint", "start": "bigint", "left": "int", "string": "binary"}
    strings = saved(map_batches(texts.join(wanted, "doc_id").select("doc_id", "wanted", "text"), fields, _fetch), "strings")

    runs = {"doc_id": "bigint", "start": "bigint", "n": "bigint"}
    crowded = kinds.where(F.col("kinds") > group_pieces).select("key")
    ordered = map_groups(strings.join(crowded, "key", "left_anti"), "key", runs, _order, rows=16384)
    out = whole.unionByName(ordered)
    if not crowded.isEmpty():
        hashed = map_batches(
            strings.join(crowded, "key", "left_semi").select("doc_id", "start", "string"),
            {"doc_id": "bigint", "start": "bigint", "hash": "binary"},
            _window_hashes,
        )
        hashed = saved(hashed, "window-hashes")
        again = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
        out = out.unionByName(hashed.join(again, "hash").select("doc_id", "start", F.lit(1).cast("bigint").alias("n")))
    return out


def kept_ranges(length: int, runs: list) -> list[tuple[int, int]]:
    """The byte ranges that runs of repeated windows leave of a text."""
    out, at = [], 0
    for start, end in sorted((r["start"], r["start"] + r["n"] + WINDOW - 1) for r in runs or ()):
        if start > at:
            out.append((at, start))
        at = max(at, end)
    return [*out, (at, length)] if at < length else out


def _digests():
    def work(ids, texts, runs):
        out = [], [], [], [], []
        for doc, text, own in zip(ids, texts, runs):
            raw = _bytes(text)
            kept = kept_ranges(len(raw), own)
            left = sum(b - a for a, b in kept)
            removed = len(kept) + 1 - (bool(kept) and kept[0][0] == 0) - (bool(kept) and kept[-1][1] == len(raw)) if left < len(raw) else 0
            digest = hashlib.sha256()
            for a, b in kept:
                digest.update(raw[a:b])
            for column, value in zip(out, (doc, len(raw), len(raw) - left, removed, digest.hexdigest())):
                column.append(value)
        return out

    return work


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the repeated ``runs`` in it, for every row."""
    runs = saved(repeated_runs(docs), "runs").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").select("doc_id", "text", "runs")


def _clean():
    def work(ids, texts, runs):
        out = []
        for text, own in zip(texts, runs):
            raw = _bytes(text)
            left = b"".join(raw[a:b] for a, b in kept_ranges(len(raw), own))
            out.append(None if text is None else left.decode("utf-8", "ignore"))  # a repeat may end within a character
        return ids, out

    return work


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without its repeated bytes."""
    return map_batches(with_runs(docs), {"doc_id": "bigint", "text": "string"}, _clean)


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and what is left?"""
    fields = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    return map_batches(with_runs(read(spark, base_dir, "documents")), fields, _digests)

"""Words as bags of hashed parts, a batch of distinct words at a time.

The parts of a word are its byte n-grams, with marks for its two ends, so
that affixes differ from the same letters inside a word, and the whole word.
"""

from __future__ import annotations

import numpy as np

EDGES = b".,;:!?\"'()[]{}*%$&#|<>"


class Vocabulary(dict):
    """Numbers distinct words in the order in which they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def parts(words: list[bytes], buckets: int, sizes: tuple[int, ...] = (2, 3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every part of every word, and the word that owns it.

    ``sizes``: lengths of the n-grams, marks included.
    """
    marked = [b"<" + (w.strip(EDGES) or w) + b">" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(marked)), lengths)
    starts = np.cumsum(lengths) - lengths
    ids, owners = [], []
    rolling = letters
    for n in range(2, max(sizes) + 1):
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + letters[n - 1 :]
        whole = owner[n - 1 :] == owner[: len(rolling)]
        if n in sizes:
            ids.append(rolling[whole] ^ np.uint64(n))
            owners.append(owner[: len(rolling)][whole])
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    spread = (letters + place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    ids.append(np.add.reduceat(spread ^ (spread >> np.uint64(31)), starts) if len(words) else letters[:0])
    owners.append(np.arange(len(words)))
    mixed = np.concatenate(ids) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


#: Words whose parts are held at a time.
WORDS = 1 << 14


def word_scores(words: list[bytes], weights: np.ndarray, sizes: tuple[int, ...] = (2, 3, 4, 5)) -> np.ndarray:
    """Mean of ``weights`` (one row per bucket) over the parts of each word, a block of words at a time."""
    out = np.empty((len(words), weights.shape[1]))
    for at in range(0, len(words), WORDS):
        block = words[at : at + WORDS]
        ids, owners = parts(block, len(weights), sizes)
        for column, values in enumerate(weights.T):
            out[at : at + WORDS, column] = averages(values, ids, owners, len(block))
    return out


def averages(values: np.ndarray, ids: np.ndarray, owners: np.ndarray, n_words: int) -> np.ndarray:
    """Mean of ``values`` (one per bucket) over the parts of each word."""
    counts = np.bincount(owners, minlength=n_words)
    return np.bincount(owners, values[ids], minlength=n_words) / np.maximum(counts, 1)

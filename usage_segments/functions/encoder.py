"""Text encoders for similarity search.

The production encoder is a sentence-embedding model that produces
384-wide vectors (stored vectors carry its id).  Model files are not part
of this library, so the default here is a **lexical** stand-in: signed
feature hashing of lower-cased word unigrams and bigrams into 384 buckets,
L2-normalised.  It matches texts that share words and numbers, not texts
that share meaning.

Every encoder, the stand-in included, is a :class:`BatchEncoder`: a
function from a batch of strings to an ``(n, dim)`` array, applied with an
Arrow UDF so the model (or NumPy) sees whole batches.
"""

from __future__ import annotations

from collections.abc import Callable
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM = 384
HASHING_ENCODER_ID = "hash384-v1"


def l2_norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _scaled(vec: Column, norm: Column) -> Column:
    return F.transform(vec, lambda x: F.when(norm > 0, x.cast("double") / norm).otherwise(x.cast("double")).cast("float"))


def with_l2_normalized(df: DataFrame, vec: str, out: str, norm_out: str | None = None) -> DataFrame:
    """Add ``out`` = ``vec`` divided by its length, as floats (zero stays zero)."""
    norm = norm_out or "__norm"
    staged = df.withColumn(norm, l2_norm(F.col(vec))).withColumn(out, _scaled(F.col(vec), F.col(norm)))
    return staged if norm_out else staged.drop(norm)


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Rows divided by their length, as floats (zero stays zero): what
    :func:`with_l2_normalized` gives, for a whole batch at a time."""
    wide = vectors.astype(np.float64)
    squares = np.zeros(len(wide))
    for column in wide.T:  # added up in the same order, so that every digit agrees
        squares += column * column
    norms = np.sqrt(squares)[:, None]
    return np.divide(wide, norms, out=wide, where=norms > 0).astype(np.float32)


@dataclass(frozen=True)
class BatchEncoder:
    """A model encoder: ``encode(list_of_texts) -> array (n, dim)``."""

    encoder_id: str
    encode: Callable[[list[str]], np.ndarray]
    dim: int = DIM

    def with_vector(self, df: DataFrame, text: str, out: str) -> DataFrame:
        encode = self.encode

        @F.arrow_udf(T.ArrayType(T.FloatType()))
        def embed(texts: pa.Array) -> pa.Array:
            if not len(texts):
                return pa.array([], pa.list_(pa.float32()))
            vectors = unit_length(np.asarray(encode([t or "" for t in texts.to_pylist()]), dtype=np.float32))
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()))

        return df.withColumn(out, embed(F.col(text)))


def with_vector(df: DataFrame, text: str, out: str, encoder: BatchEncoder | None = None) -> DataFrame:
    """Add ``out``, the vector of ``text`` by ``encoder`` (the hashing stand-in by default)."""
    return (encoder or HASHING_ENCODER).with_vector(df, text, out)


_TOKEN = re.compile(r"[\W_]+")


def hashing_encode(texts: list[str], dim: int = DIM) -> np.ndarray:
    """Signed feature hashing of lower-cased word unigrams and bigrams,
    L2-normalised; an empty text gives the zero vector."""
    found, sizes = [], []
    for text in texts:
        words = [w for w in _TOKEN.split((text or "").lower()) if w]
        grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        found += grams
        sizes.append(len(grams))
    # Texts share most of their words, and each is hashed once.
    numbers = {g: i for i, g in enumerate(dict.fromkeys(found))}
    hashes = np.fromiter((xxhash.xxh64_intdigest(g.encode("utf-8")) for g in numbers), np.uint64, len(numbers))
    slots = (hashes % np.uint64(dim)).astype(np.int64)
    signs = np.where((hashes >> np.uint64(20)) & np.uint64(1), -1.0, 1.0)
    gram = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    row = np.repeat(np.arange(len(texts)), sizes)
    out = np.bincount(row * dim + slots[gram], signs[gram], len(texts) * dim).reshape(-1, dim)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


HASHING_ENCODER = BatchEncoder(HASHING_ENCODER_ID, hashing_encode)


def encoder_id(encoder: BatchEncoder | None) -> str:
    return HASHING_ENCODER_ID if encoder is None else encoder.encoder_id

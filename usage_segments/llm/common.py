"""What the text operators share: table readers, written intermediates,
Arrow-batched text functions and streams of whole groups.

A text function runs inside Spark's Python workers on one Arrow batch at a
time; nothing here gathers a table, a group or a partition in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.operators.lineage import checkpoint_dir

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: Bytes of an Arrow batch that a text function gets at a time.
SLICE_BYTES = 6_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that what a function makes of its texts stays small."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    A lost executor then costs a re-read, and the plan starts afresh from
    compressed columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def stretch(length: Column, seed: int) -> Column:
    """A stretch of ``text`` from a place that differs from text to text."""
    length = F.greatest(length, F.lit(1)).cast("int")
    room = F.greatest(F.length("text") - length, F.lit(0)) + 1
    return F.substr(F.col("text"), (F.pmod(F.xxhash64(F.lit(seed), "text"), room) + 1).cast("int"), length)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def map_batches(df: DataFrame, fields: dict[str, str], start: Callable, *args) -> DataFrame:
    """Run a column-wise Python function over Arrow batches of ``df``.

    ``start(*args)`` is called once per task and returns the function; that
    gets one Python list per column of ``df`` and returns one sequence per
    entry of ``fields`` (name to SQL type), of any common length.
    """
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start(*args)
        for batch in batches:
            for part in slices(batch):
                columns = work(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t, from_pandas=False) for c, t in zip(columns, types, strict=True)], names=list(fields)
                )

    return df.mapInArrow(run, ", ".join(f"`{k}` {t}" for k, t in fields.items()))


def map_groups(df: DataFrame, key: str, fields: dict[str, str], work: Callable, *args, rows: int = 65536) -> DataFrame:
    """Run ``work`` over runs of whole groups of ``df``, many groups a call.

    Rows are shuffled and sorted by ``key``; each call gets Arrow columns
    that hold about ``rows`` rows and never part of a group. The caller
    bounds the size of a group.
    """
    types = [ARROW_TYPES[t] for t in fields.values()]
    at = df.columns.index(key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: pa.Table) -> pa.RecordBatch:
            columns = work(*(c.combine_chunks() for c in table.columns), *args)
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=list(fields))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                keys = table.column(at).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1], side="left"))
                if cut:
                    yield done(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield done(pa.Table.from_batches(held))

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, ", ".join(f"`{k}` {t}" for k, t in fields.items()))

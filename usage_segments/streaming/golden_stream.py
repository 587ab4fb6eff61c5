"""The golden table built incrementally from a stream of usage exports.

Usage export files are read as a stream (declared schema, oldest file
first), each micro-batch is left-joined to the static international export
(a stream-static join: the static side is re-read per batch, the stream is
never buffered; a batch therefore takes in at least as many bytes as the static
side has, so that all re-reading together stays below the size of the stream),
and the joined rows are appended to the golden table by
Spark's file sink.  The sink and the checkpoint together make the append
exactly-once: after a stop, restarting with the same checkpoint folder
resumes from the first unprocessed file without losing or repeating rows.

No watermark is used on purpose: every row belongs in the table, however
late its ``extracted_at`` (the export is a snapshot, not an event stream),
and the join holds no streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usage_segments.plans.integrate import golden_rows
from usage_segments.sources import sinks, tables

#: Bytes of usage exports that a batch takes in, at least.
BATCH_BYTES = 256 << 20


def start_golden_stream(
    spark: SparkSession,
    usage_path: str,
    intl: DataFrame,
    output: str,
    checkpoint: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
):
    """Start the streaming query and return it (``StreamingQuery``)."""
    usage = tables.nan_to_null(
        spark.readStream.schema(tables.USAGE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", False)
        .parquet(usage_path)
    )
    joined = golden_rows(usage, intl)
    writer = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def golden_table_stream(spark: SparkSession, tables_dir: str, root: str | None = None, run: str | None = None) -> DataFrame:
    """Run the stream over every usage export available now and return the
    golden table it appended.  Passing the ``run`` of an interrupted call
    resumes it."""
    root = root or sinks.output_root(spark)
    run = run or sinks.new_version()
    base = f"{root.rstrip('/')}/golden_stream/{run}"
    intl = tables.read_intl(spark, tables_dir)
    # A glob that fits this one name: the source then watches the exports' folder.
    usage_files = f"{tables_dir.rstrip('/')}/subscriber_usage.parque[t]"
    batch = max(BATCH_BYTES, sinks.stored_bytes(spark, tables.table_path(tables_dir, "intl_usage")))
    query = start_golden_stream(spark, usage_files, intl, f"{base}/table", f"{base}/checkpoint", batch)
    query.awaitTermination()
    return spark.read.schema(golden_rows(tables.read_usage(spark, tables_dir), intl).schema).parquet(f"{base}/table")

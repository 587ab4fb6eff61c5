"""Embeddings and similarity search over subscriber descriptions.

* ``l2_normalize``: stored vectors scaled to unit length.
* ``vector_top_k`` / ``search_hits``: exact top-k of logged request vectors
  over stored vectors (:mod:`usage_segments.operators.topk`).
* ``embed_text``: descriptions and request texts through the encoder.
* ``embedding_refresh_plan`` / ``embedding_refresh``: keep the vector table
  in step with the current descriptions, resumably.
* ``semantic_search``: embed each request's text and search the
  description vectors made by the same encoder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.functions.encoder import BatchEncoder, encoder_id, with_l2_normalized, with_vector
from usage_segments.operators.lineage import cut
from usage_segments.operators.partitioning import by_key
from usage_segments.operators.topk import top_k
from usage_segments.plans import integrate
from usage_segments.plans.integrate import KEY
from usage_segments.plans.profiles import describe_subscribers_of, description_rows
from usage_segments.sources import sinks, tables

CURRENT_STORED_ENCODER = "enc384-b"
VECTOR_DIM = 384
DEFAULT_K = 10

#: A vector takes the room of about so many rows of short columns.
VECTOR_ROWS = 8

#: The published vector table, and vectors embedded since its last version.
VECTORS = "subscriber_vectors"
NEW_VECTORS = "new_subscriber_vectors"


def requests_of(search_requests: DataFrame) -> DataFrame:
    """Distinct logged requests with ``k`` defaulted to 10."""
    return search_requests.distinct().select(
        "query_id", "query_text", "query_vector", F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k")
    )


def usage_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage LEFT JOIN international rows with the figures a hit shows."""
    rows = description_rows(spark, tables_dir)
    return rows.select(
        KEY,
        F.col("voice_total_calls").alias("voice_calls"),
        F.col("data_total_mb").alias("data_mb"),
        F.col("sms_total_messages").alias("sms"),
        (F.col("intl_total_calls") > 0).alias("is_international"),
    )


def hits_with_usage(hits: DataFrame, figures: DataFrame, with_rank: bool = False) -> DataFrame:
    return hits.join(figures, KEY).select(
        "query_id",
        *(["rank"] if with_rank else []),
        F.col(KEY).alias("customer_id"),
        F.col("score").alias("similarity_score"),
        "voice_calls",
        "data_mb",
        "sms",
        "is_international",
    )


def refresh_plan_of(descriptions: DataFrame, stored: DataFrame, usage_keys: DataFrame, current: str) -> DataFrame:
    """'reuse' / 'embed' per distinct current (key, text hash); 'delete' per
    distinct stored (key, text hash) whose subscriber is gone."""
    rows = usage_keys.count()
    current_texts = by_key(descriptions.select(KEY, "text_hash"), rows, KEY, "text_hash").distinct()
    valid = (
        stored.where(
            (F.col("encoder") == current) & F.col("vector").isNotNull() & (F.size("vector") == VECTOR_DIM)
        )
        .select(KEY, "text_hash")
        .distinct()
        .withColumn("__valid", F.lit(True))
    )
    keep_or_embed = current_texts.join(valid, [KEY, "text_hash"], "left").select(
        KEY, "text_hash", F.when(F.col("__valid"), F.lit("reuse")).otherwise(F.lit("embed")).alias("action")
    )
    gone = (
        stored.select(KEY, "text_hash")
        .distinct()
        .join(by_key(usage_keys.select(KEY), rows, KEY), KEY, "left_anti")
        .select(KEY, "text_hash", F.lit("delete").alias("action"))
    )
    return keep_or_embed.unionByName(gone)


# ---------------------------------------------------------------- queries


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors scaled to unit length (zero vectors stay zero)."""
    v = tables.read_vectors(spark, tables_dir).where(F.col("vector").isNotNull())
    return with_l2_normalized(v, "vector", "unit", norm_out="norm").select(KEY, "embedded_at", "norm", F.col("unit").alias("vector"))


def vector_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-k stored vectors by inner product for each logged request vector."""
    req = requests_of(tables.read_search_requests(spark, tables_dir))
    return top_k(req, tables.read_vectors(spark, tables_dir))


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top stored-vector hits per logged request, with the subscriber's usage."""
    req = requests_of(tables.read_search_requests(spark, tables_dir))
    usage_keys = tables.read_usage(spark, tables_dir).select(KEY).distinct()
    candidates = tables.read_vectors(spark, tables_dir).join(usage_keys, KEY, "left_semi")
    return hits_with_usage(top_k(req, candidates), usage_figures(spark, tables_dir))


def embed_text(spark: SparkSession, tables_dir: str, encoder: BatchEncoder | None = None) -> DataFrame:
    """Vectors of every subscriber description and every logged request text."""
    desc = describe_subscribers_of(description_rows(spark, tables_dir))
    subs = desc.select(
        F.lit("subscriber").alias("source"), F.col(KEY).alias("id"), F.col("description").alias("text")
    ).distinct()
    reqs = requests_of(tables.read_search_requests(spark, tables_dir)).select(
        F.lit("search").alias("source"), F.col("query_id").alias("id"), F.col("query_text").alias("text")
    )
    texts = subs.unionByName(reqs)
    return with_vector(texts.withColumn("encoder", F.lit(encoder_id(encoder))), "text", "vector", encoder)


def embedding_refresh_plan(spark: SparkSession, tables_dir: str, current: str = CURRENT_STORED_ENCODER) -> DataFrame:
    """Per current description and stored vector: reuse, embed anew or delete."""
    desc = describe_subscribers_of(description_rows(spark, tables_dir))
    return refresh_plan_of(desc, tables.read_vectors(spark, tables_dir), tables.read_usage(spark, tables_dir), current)


def embedding_refresh(
    spark: SparkSession,
    tables_dir: str,
    encoder: BatchEncoder | None = None,
    root: str | None = None,
    chunks: int = 16,
) -> DataFrame:
    """Bring the published vector table in step with the current descriptions.

    Valid vectors of the encoder are reused, from the export of stored vectors
    and from earlier refreshes; new or changed descriptions are embedded;
    vectors of vanished subscribers are dropped.  Texts are embedded in
    ``chunks``, each written when done, so a refresh that was interrupted goes
    on with what is still missing.  Returns the refreshed table.
    """
    current = encoder_id(encoder)
    root = root or sinks.output_root(spark)
    desc = describe_subscribers_of(description_rows(spark, tables_dir))
    usage = tables.read_usage(spark, tables_dir)
    stored = tables.read_vectors(spark, tables_dir)
    for path in _earlier_vectors(spark, root):
        stored = stored.unionByName(spark.read.schema(stored.schema).parquet(path))
    plan = cut(refresh_plan_of(desc, stored, usage, current))

    # Texts and vectors are long, so they are dealt out before anything sorts them.
    same, rows = [KEY, "text_hash"], usage.count()
    texts = by_key(desc, rows, *same).dropDuplicates(same)
    missing = by_key(plan.where(F.col("action") == "embed").select(same), rows, *same).join(texts, same)
    missing = cut(missing.select(KEY, "text_hash", "description", F.pmod(F.xxhash64(KEY), F.lit(chunks)).alias("chunk")))
    valid = stored.where((F.col("encoder") == current) & (F.size("vector") == VECTOR_DIM))
    reused = by_key(plan.where(F.col("action") == "reuse").select(same), VECTOR_ROWS * rows, *same)
    refreshed = by_key(valid, VECTOR_ROWS * rows, *same).join(reused, same, "left_semi").select(stored.columns)
    for (chunk,) in missing.select("chunk").distinct().orderBy("chunk").collect():
        part = with_vector(missing.where(F.col("chunk") == chunk), "description", "vector", encoder).select(
            KEY, "text_hash", F.lit(current).alias("encoder"), "vector", F.lit(dt.datetime.now()).alias("embedded_at")
        )
        path = sinks.publish(part, root, NEW_VECTORS)
        refreshed = refreshed.unionByName(spark.read.schema(stored.schema).parquet(path))
    return spark.read.parquet(sinks.publish(refreshed, root, VECTORS))


def _earlier_vectors(spark: SparkSession, root: str) -> list[str]:
    """The published vector table, and what later, unfinished refreshes embedded."""
    published = sinks.versions(spark, root, VECTORS)[-1:]
    since = published[0].rsplit("=", 1)[1] if published else ""
    return published + [p for p in sinks.versions(spark, root, NEW_VECTORS) if p.rsplit("=", 1)[1] > since]


def semantic_search(
    spark: SparkSession, tables_dir: str, encoder: BatchEncoder | None = None, root: str | None = None
) -> DataFrame:
    """Embed each logged request's text and return its k most similar
    subscribers with usage, by the vector table, which is refreshed first."""
    index = embedding_refresh(spark, tables_dir, encoder, root)
    req = requests_of(tables.read_search_requests(spark, tables_dir))
    queries = with_vector(req, "query_text", "query_vector_new", encoder).select(
        "query_id", F.col("query_vector_new").alias("query_vector"), "k"
    )
    return hits_with_usage(top_k(queries, index), usage_figures(spark, tables_dir), with_rank=True)

"""Readers for the subscriber-usage exports, with declared schemas.

Every table is read with an explicit schema (no inference) so that a new
export with a drifting type fails loudly instead of silently changing a
plan.  Doubles may carry NaN in the exports; NaN is turned into SQL NULL on
read, so downstream averages, comparisons and fills behave like SQL
(``NaN > 0`` is true in Spark and would poison every mean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("subscriberid", T.LongType()),
        T.StructField("voice_total_duration_mins", T.DoubleType()),
        T.StructField("voice_total_calls", T.LongType()),
        T.StructField("voice_avg_duration_mins", T.DoubleType()),
        T.StructField("voice_morning_calls", T.LongType()),
        T.StructField("voice_evening_calls", T.LongType()),
        T.StructField("voice_night_calls", T.LongType()),
        T.StructField("sms_total_messages", T.LongType()),
        T.StructField("data_total_mb", T.DoubleType()),
        T.StructField("data_downlink_mb", T.DoubleType()),
        T.StructField("data_uplink_mb", T.DoubleType()),
        T.StructField("call_lover", T.IntegerType()),
        T.StructField("data_lover", T.IntegerType()),
        T.StructField("download_lover", T.IntegerType()),
        T.StructField("upload_lover", T.IntegerType()),
        T.StructField("tariff_plan", T.StringType()),
        T.StructField("home_region", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

INTL_SCHEMA = T.StructType(
    [
        T.StructField("subscriberid", T.LongType()),
        T.StructField("intl_total_calls", T.LongType()),
        T.StructField("intl_total_duration_mins", T.DoubleType()),
        T.StructField("intl_countries_called", T.LongType()),
        T.StructField("intl_top_country", T.StringType()),
        T.StructField("intl_all_countries", T.StringType()),
    ]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("subscriberid", T.LongType()),
        T.StructField("kmeans_cluster", T.IntegerType()),
        T.StructField("dbscan_cluster", T.IntegerType()),
    ]
)

VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("subscriberid", T.LongType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("embedded_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("query_vector", T.ArrayType(T.FloatType())),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CLUSTERING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("n_clusters", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "subscriber_usage": USAGE_SCHEMA,
    "intl_usage": INTL_SCHEMA,
    "segment_labels": LABELS_SCHEMA,
    "stored_vectors": VECTORS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "clustering_requests": CLUSTERING_REQUESTS_SCHEMA,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, leaving other columns alone."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_exported(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema, values as they are."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema, NaN already turned into NULL."""
    return nan_to_null(read_exported(spark, base_dir, name))


def read_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_usage")


def read_intl(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "intl_usage")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "segment_labels")


def read_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_vectors")


def read_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def read_clustering_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "clustering_requests")

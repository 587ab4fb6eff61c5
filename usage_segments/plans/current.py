"""What subscribers do now: one current row each, label upkeep and upsell.

The exports keep earlier extracts of a subscriber beside the latest one. The
jobs here act on subscribers, not on extracts, so they start from one row per
subscriber: its latest usage with its international usage, if any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.operators import kmeans
from usage_segments.operators.lineage import cut
from usage_segments.plans import integrate
from usage_segments.plans.features import standardized_points
from usage_segments.plans.integrate import KEY
from usage_segments.plans.models import stored_centres
from usage_segments.plans.segments import cluster_packages_of
from usage_segments.sources import sinks, tables


def latest_rows(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One whole row per subscriber: the greatest by the columns ``by``.

    The other columns break ties, so the choice doesn't depend on the order of
    rows. Copies of one subscriber are reduced before the shuffle.
    """
    order = [*by, *[c for c in df.columns if c not in (KEY, *by)]]
    best = df.groupBy(KEY).agg(F.max(F.struct(*order)).alias("row"))
    return best.select(*[F.col(KEY) if c == KEY else F.col("row")[c].alias(c) for c in df.columns])


def current_golden(usage: DataFrame, intl: DataFrame) -> DataFrame:
    """The golden row of every current subscriber."""
    return integrate.golden_rows(latest_rows(usage, ("extracted_at",)), latest_rows(intl))


def clear_labels(labels: DataFrame) -> DataFrame:
    """The k-means label of each subscriber that has exactly one."""
    return (
        labels.groupBy(KEY)
        .agg(F.min("kmeans_cluster").alias("kmeans_cluster"), F.max("kmeans_cluster").alias("other"))
        .where(F.col("kmeans_cluster") == F.col("other"))
        .select(KEY, "kmeans_cluster")
    )


def refreshed_labels(golden: DataFrame, labels: DataFrame) -> DataFrame:
    """``subscriberid``, ``kmeans_cluster`` and ``origin`` of every row of ``golden``.

    A clear stored label is kept. Other subscribers get the label whose centre,
    the mean of those that keep it, is nearest on the standardized features:
    the smaller one on a tie, null if no subscriber has a clear label.
    """
    points, feats = standardized_points(golden)
    points = cut(points)
    clear = cut(clear_labels(labels))
    centres, ids = stored_centres(points, feats, clear)
    nearest = kmeans.nearest(feats, centres, ids)["label"] if ids else F.lit(None)
    stored = F.col("kmeans_cluster")
    return points.join(clear, KEY, "left").select(
        KEY,
        F.coalesce(stored, nearest).cast("int").alias("kmeans_cluster"),
        F.when(stored.isNotNull(), "kept").otherwise("assigned").alias("origin"),
    )


def upsell_targets_of(golden: DataFrame, labels: DataFrame, packages: DataFrame) -> DataFrame:
    """Services whose usage is above the allowance of the subscriber's segment.

    ``golden`` has one row per subscriber; ``packages`` one per segment, which
    is why it is broadcast.
    """
    members = labels.where(F.col("kmeans_cluster").isNotNull()).select(KEY, "kmeans_cluster").distinct()
    services = [
        ("data", F.col("data_total_mb") / 1024.0, "data_package_gb"),
        ("voice", F.col("voice_total_duration_mins"), "call_minutes_package"),
        ("sms", F.col("sms_total_messages"), "sms_package"),
        ("international", F.col("intl_total_duration_mins"), "international_addon_mins"),
    ]
    compared = F.array(
        *[
            F.struct(
                F.lit(service).alias("service"),
                usage.cast("double").alias("usage"),
                F.col(allowance).cast("double").alias("allowance"),
            )
            for service, usage, allowance in services
        ]
    )
    return (
        integrate.fill_numeric(golden)
        .join(members, KEY)
        .join(F.broadcast(packages.withColumnRenamed("cluster_id", "kmeans_cluster")), "kmeans_cluster")
        .select(KEY, "kmeans_cluster", F.inline(compared))
        .where(F.col("usage") > F.col("allowance"))
        .withColumn("excess", F.col("usage") - F.col("allowance"))
    )


# ---------------------------------------------------------------- queries


def load_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_golden(tables.read_usage(spark, tables_dir), tables.read_intl(spark, tables_dir))


def segment_label_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One k-means label per current subscriber, published as ``refreshed_labels``."""
    refreshed = refreshed_labels(load_current(spark, tables_dir), tables.read_labels(spark, tables_dir))
    return spark.read.parquet(sinks.publish(refreshed, root or sinks.output_root(spark), "refreshed_labels"))


def upsell_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers who use more of a service than their segment's package holds."""
    packages = cluster_packages_of(integrate.load_labelled(spark, tables_dir, "kmeans_cluster"))
    return upsell_targets_of(load_current(spark, tables_dir), tables.read_labels(spark, tables_dir), packages)

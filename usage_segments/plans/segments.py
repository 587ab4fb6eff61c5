"""Per-segment aggregates, segment naming and package sizing.

Every function here takes the label column as an argument, so it serves
k-means labels, density labels or any other grouping.  The per-cluster
work is one hash aggregate (partial aggregation in each task, one row per
cluster per task shuffled); everything after that runs on a table with one
row per cluster, whose size is bounded by the number of clusters, not by
the data.  Totals over clusters use an unpartitioned window on that small
table only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usage_segments.functions.columns import (
    DATA_GB_TIERS,
    FLAG_TYPES,
    INTL_MINUTE_TIERS,
    MINUTE_TIERS,
    SMS_TIERS,
    ratio,
    snap_to_tier,
)
from usage_segments.plans import integrate
from usage_segments.plans.integrate import FEATURES, KEY, labelled_golden_rows
from usage_segments.sources import tables

FLAGS = [f for f, _ in FLAG_TYPES]
CLUSTER_TYPES = {"kmeans": "kmeans_cluster", "dbscan": "dbscan_cluster"}

# Cut-offs of the segmentation job's rules.
INTERNATIONAL_TRAIT_SHARE = 0.1
INTERNATIONAL_ADDON_SHARE = 0.05
PRIMARY_TYPE_MIN_PCT = 20.0
STRONG_MATCH_PCT = 30.0
PACKAGE_HEADROOM = 1.2


def _everything() -> Window:
    """One window over all rows of a small per-cluster table."""
    return Window.partitionBy()


def label_column(cluster_type: str) -> str:
    if cluster_type not in CLUSTER_TYPES:
        raise ValueError(f"unknown cluster type {cluster_type!r}; expected one of {sorted(CLUSTER_TYPES)}")
    return CLUSTER_TYPES[cluster_type]


# ---------------------------------------------------------------- sizes and means


def cluster_sizes_of(labelled: DataFrame) -> DataFrame:
    """Rows and share per label (column ``label``), noise (-1) shown apart."""
    g = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(_everything())
    noise = F.coalesce(F.sum(F.when(F.col("label") == -1, F.col("rows"))).over(_everything()), F.lit(0).cast("long"))
    return g.select(
        F.col("label").cast("int").alias("label"),
        F.when(F.col("label") == -1, F.lit("Noise")).otherwise(F.concat(F.lit("Cluster "), F.col("label").cast("string"))).alias("label_name"),
        "rows",
        (F.col("rows") / n * 100.0).alias("pct"),
        F.count(F.when(F.col("label") != -1, F.lit(1))).over(_everything()).cast("long").alias("n_clusters"),
        noise.alias("noise_rows"),
        (noise / n * 100.0).alias("noise_pct"),
    )


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """One row per label: size, raw feature means (nulls skipped) and flag
    shares in percent, all from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("size")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FEATURES]
    aggs += [(F.avg(F.col(f).cast("double")) * 100.0).alias(f"pct_{f}") for f in FLAGS]
    return labelled.groupBy("label").agg(*aggs)


def cluster_means_of(labelled: DataFrame) -> DataFrame:
    prof = cluster_profile(labelled)
    return prof.select(F.col("label").cast("int").alias("label"), *[f"mean_{c}" for c in FEATURES])


def flag_match_of(labelled: DataFrame) -> DataFrame:
    prof = cluster_profile(labelled)
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"pct_{f}").alias("match_pct")) for f in FLAGS])
    return prof.select(F.col("label").cast("int").alias("label"), F.explode(rows).alias("s")).select(
        "label", "s.flag", "s.match_pct", (F.col("s.match_pct") > STRONG_MATCH_PCT).alias("strong")
    )


def cluster_summary_of(serving: DataFrame, label_col: str) -> DataFrame:
    """Size, share of all serving rows (unlabelled rows count in the
    denominator) and means of minutes, MB, SMS and international calls."""
    g = serving.groupBy(F.col(label_col).alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("voice_total_duration_mins").alias("avg_voice_mins"),
        F.avg("data_total_mb").alias("avg_data_mb"),
        F.avg("sms_total_messages").alias("avg_sms"),
        F.avg("intl_total_calls").alias("avg_intl_calls"),
    )
    return g.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "size",
        (F.col("size") / F.sum("size").over(_everything()) * 100.0).alias("percentage"),
        "avg_voice_mins",
        "avg_data_mb",
        "avg_sms",
        "avg_intl_calls",
    ).where(F.col("cluster_id").isNotNull())


def segment_distribution_of(serving: DataFrame) -> DataFrame:
    return (
        serving.where(F.col("kmeans_cluster").isNotNull())
        .groupBy(F.col("kmeans_cluster").alias("cluster"))
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.avg("voice_total_calls").alias("avg_calls"),
            F.avg("data_total_mb").alias("avg_data_mb"),
            F.avg("sms_total_messages").alias("avg_sms"),
        )
    )


def cluster_spread_of(summary: DataFrame) -> DataFrame:
    s = summary.agg(
        F.sum("size").cast("long").alias("total_members"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.max("size").alias("largest_size"),
        F.min("size").alias("smallest_size"),
        F.min("avg_voice_mins").alias("min_avg_voice"),
        F.max("avg_voice_mins").alias("max_avg_voice"),
        F.min("avg_data_mb").alias("min_avg_data"),
        F.max("avg_data_mb").alias("max_avg_data"),
    )
    t = F.col("total_members")
    return s.select(
        "total_members",
        "n_clusters",
        "largest_size",
        ratio(F.col("largest_size"), t, 100.0).alias("largest_pct"),
        "smallest_size",
        ratio(F.col("smallest_size"), t, 100.0).alias("smallest_pct"),
        "min_avg_voice",
        "max_avg_voice",
        "min_avg_data",
        "max_avg_data",
    )


COHORT_METRICS = ("avg_voice_mins", "avg_data_mb", "avg_sms")


def cohort_compare_of(summary: DataFrame) -> DataFrame:
    """Every ordered pair of clusters on each metric, with % delta and band.

    Both sides are the per-cluster summary (one row per cluster), so the
    pair join is bounded by clusters squared, never by subscriber rows.
    """
    long = summary.select(
        "cluster_id",
        "size",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in COHORT_METRICS])).alias("s"),
    ).select("cluster_id", "size", "s.metric", "s.value")
    a = long.select(F.col("cluster_id").alias("cluster_a"), F.col("size").alias("size_a"), "metric", F.col("value").alias("value_a"))
    b = long.select(F.col("cluster_id").alias("cluster_b"), F.col("size").alias("size_b"), "metric", F.col("value").alias("value_b"))
    pairs = a.join(b, "metric").where(F.col("cluster_a") != F.col("cluster_b"))
    delta = F.when(F.col("value_a") > 0, (F.col("value_b") - F.col("value_a")) / F.col("value_a") * 100.0).otherwise(F.lit(0.0))
    pairs = pairs.withColumn("delta_pct", delta)
    band = (
        F.when(F.abs(F.col("delta_pct")) > 50, F.lit("major"))
        .when(F.abs(F.col("delta_pct")) > 20, F.lit("significant"))
        .otherwise(F.lit("similar"))
    )
    return pairs.select("cluster_a", "cluster_b", "metric", "size_a", "size_b", "value_a", "value_b", "delta_pct", band.alias("band"))


def cluster_filter_of(summary: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Keep the chosen clusters; an empty choice keeps all.  Shares are not
    renormalised: they stay shares of every subscriber."""
    ids = [int(i) for i in ids]
    return summary.where(F.col("cluster_id").isin(ids)) if ids else summary


# ---------------------------------------------------------------- naming rules


def persona_expr(avg_intl: Column, mean_mb: Column, avg_voice: Column) -> Column:
    return (
        F.when(avg_intl > 0.5, F.lit("International Users"))
        .when(mean_mb > 500, F.lit("Heavy Data Users"))
        .when(avg_voice > 20, F.lit("Heavy Voice Users"))
        .when(mean_mb > 100, F.lit("Moderate Data Users"))
        .when(avg_voice > 5, F.lit("Moderate Voice Users"))
        .otherwise(F.lit("Light Users"))
    )


def cluster_persona_of(labelled: DataFrame) -> DataFrame:
    g = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("voice_total_duration_mins").alias("avg_voice"),
        F.avg("data_total_mb").alias("mean_mb"),
        F.avg("intl_total_calls").alias("avg_intl"),
    )
    return g.select(
        F.col("label").cast("int").alias("cluster_id"),
        persona_expr(F.col("avg_intl"), F.col("mean_mb"), F.col("avg_voice")).alias("persona"),
        "size",
        (F.col("size") / F.sum("size").over(_everything()) * 100.0).alias("pct"),
        "avg_voice",
        (F.col("mean_mb") / 1024.0).alias("avg_gb"),
        "avg_intl",
    )


def annotate_members_of(golden: DataFrame, labels: DataFrame) -> DataFrame:
    """Every golden row (left-joined to its labels) with its k-means
    cluster's display name, persona, size, share and mean usage.

    The per-cluster table has one row per cluster, so it is broadcast.
    """
    lab = labels.select(KEY, "kmeans_cluster")
    rows = golden.join(lab, KEY, "left")
    personas = cluster_persona_of(
        rows.where(F.col("kmeans_cluster").isNotNull()).withColumn("label", F.col("kmeans_cluster"))
    )
    joined = rows.select(KEY, "kmeans_cluster").join(
        F.broadcast(personas), F.col("kmeans_cluster") == F.col("cluster_id"), "left"
    )
    noise = F.col("kmeans_cluster") == -1
    return joined.select(
        KEY,
        "kmeans_cluster",
        F.when(noise, F.lit("Noise"))
        .when(F.col("kmeans_cluster").isNotNull(), F.concat(F.lit("Cluster "), F.col("kmeans_cluster").cast("string")))
        .alias("cluster_name"),
        F.when(noise, F.lit("Outlier/Noise")).otherwise(F.col("persona")).alias("persona"),
        F.when(noise, F.lit(None).cast("long")).otherwise(F.col("size")).alias("size"),
        "pct",
        "avg_voice",
        "avg_gb",
        "avg_intl",
    )


def traits_expr() -> Column:
    def above(c: str) -> Column:
        mean = F.col(f"mean_{c}")
        return mean > F.avg(mean).over(_everything())

    traits = F.array_compact(
        F.array(
            F.when(above("voice_total_calls"), F.lit("High Voice")),
            F.when(above("data_total_mb"), F.lit("High Data")),
            F.when(F.col("mean_is_international_user") > INTERNATIONAL_TRAIT_SHARE, F.lit("International")),
            F.when(above("sms_total_messages"), F.lit("High SMS")),
        )
    )
    return F.when(F.size(traits) == 0, F.array(F.lit("Low Usage"))).otherwise(traits)


def primary_type_exprs() -> tuple[Column, Column]:
    shares = [(F.col(f"pct_{f}"), name) for f, name in FLAG_TYPES]
    eligible = [F.when(s > PRIMARY_TYPE_MIN_PCT, s) for s, _ in shares]
    best = F.greatest(*eligible)
    name = F.lit("General User")
    for (s, label), e in reversed(list(zip(shares, eligible))):
        name = F.when(e.isNotNull() & (e == best), F.lit(label)).otherwise(name)
    return name, best


def cluster_rules_of(labelled: DataFrame) -> DataFrame:
    """Per cluster: profile columns plus ``traits``, ``primary_type`` and
    ``max_match_pct``."""
    prof = cluster_profile(labelled)
    name, best = primary_type_exprs()
    return prof.select("*", traits_expr().alias("traits"), name.alias("primary_type"), best.alias("max_match_pct"))


def cluster_traits_of(labelled: DataFrame) -> DataFrame:
    r = cluster_rules_of(labelled)
    return r.select(F.col("label").cast("int").alias("cluster_id"), "traits")


def cluster_primary_type_of(labelled: DataFrame) -> DataFrame:
    r = cluster_rules_of(labelled)
    return r.select(F.col("label").cast("int").alias("cluster_id"), "primary_type", "max_match_pct")


def cluster_packages_of(labelled: DataFrame) -> DataFrame:
    """A tariff package per cluster: mean usage plus 20%, snapped to tiers."""
    r = cluster_rules_of(labelled)
    mb, mins = F.col("mean_data_total_mb"), F.col("mean_voice_total_duration_mins")
    sms, intl = F.col("mean_sms_total_messages"), F.col("mean_intl_total_duration_mins")
    includes = F.coalesce(F.col("mean_is_international_user") > INTERNATIONAL_ADDON_SHARE, F.lit(False))
    return r.select(
        F.col("label").cast("int").alias("cluster_id"),
        F.col("primary_type").alias("cluster_type"),
        F.col("traits").alias("characteristics"),
        snap_to_tier(mb / 1024.0 * PACKAGE_HEADROOM, DATA_GB_TIERS).cast("double").alias("data_package_gb"),
        snap_to_tier(mins * PACKAGE_HEADROOM, MINUTE_TIERS).cast("int").alias("call_minutes_package"),
        snap_to_tier(sms * PACKAGE_HEADROOM, SMS_TIERS).cast("int").alias("sms_package"),
        F.when(includes, snap_to_tier(intl * PACKAGE_HEADROOM, INTL_MINUTE_TIERS)).otherwise(F.lit(0)).cast("int").alias("international_addon_mins"),
        includes.alias("includes_international"),
        mb.alias("avg_data_mb"),
        mins.alias("avg_voice_mins"),
        sms.alias("avg_sms"),
        intl.alias("avg_intl_mins"),
    )


PACKAGE_COLUMNS = (
    "cluster_type",
    "data_package_gb",
    "call_minutes_package",
    "sms_package",
    "international_addon_mins",
    "includes_international",
)


def subscriber_package_of(golden: DataFrame, labels: DataFrame) -> DataFrame:
    """Every golden row, left-joined to its labels, with its segment's package.

    There is one package per segment, so the packages are broadcast.
    """
    packages = cluster_packages_of(labelled_golden_rows(golden, labels, "kmeans_cluster"))
    return (
        golden.select(KEY)
        .join(labels.select(KEY, "kmeans_cluster"), KEY, "left")
        .join(F.broadcast(packages), F.col("kmeans_cluster") == F.col("cluster_id"), "left")
        .select(KEY, "kmeans_cluster", *PACKAGE_COLUMNS)
    )


# ---------------------------------------------------------------- queries


def cluster_sizes(spark: SparkSession, tables_dir: str, label_col: str = "dbscan_cluster") -> DataFrame:
    """Members and share per stored label, noise apart, and the cluster count."""
    return cluster_sizes_of(integrate.load_labelled(spark, tables_dir, label_col))


def cluster_means(spark: SparkSession, tables_dir: str, label_col: str = "kmeans_cluster") -> DataFrame:
    """Mean of each raw clustering feature per stored label, noise included."""
    return cluster_means_of(integrate.load_labelled(spark, tables_dir, label_col))


def flag_match(spark: SparkSession, tables_dir: str, label_col: str = "kmeans_cluster") -> DataFrame:
    """Per stored cluster, % of members carrying each upstream flag."""
    return flag_match_of(integrate.load_labelled(spark, tables_dir, label_col))


def cluster_summary(spark: SparkSession, tables_dir: str, cluster_type: str = "kmeans") -> DataFrame:
    """Per stored cluster: size, share of all subscribers and mean usage."""
    return cluster_summary_of(integrate.load_serving(spark, tables_dir), label_column(cluster_type))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data per stored k-means cluster: members and mean usage."""
    return segment_distribution_of(integrate.load_serving(spark, tables_dir))


def cluster_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the stored k-means clusters' sizes and mean usage."""
    return cluster_spread_of(cluster_summary(spark, tables_dir, "kmeans"))


def cohort_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of stored k-means clusters compared on mean usage."""
    return cohort_compare_of(cluster_summary(spark, tables_dir, "kmeans"))


def cluster_filter(spark: SparkSession, tables_dir: str, ids: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Cluster summary restricted to chosen k-means clusters."""
    return cluster_filter_of(cluster_summary(spark, tables_dir, "kmeans"), ids)


def cluster_persona(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona, size, share and mean usage per stored k-means cluster."""
    return cluster_persona_of(integrate.load_labelled(spark, tables_dir, "kmeans_cluster"))


def annotate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber row with its stored k-means cluster's annotation."""
    return annotate_members_of(integrate.load_golden(spark, tables_dir), tables.read_labels(spark, tables_dir))


def cluster_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trait list per stored k-means cluster."""
    return cluster_traits_of(integrate.load_labelled(spark, tables_dir, "kmeans_cluster"))


def cluster_primary_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment type per stored k-means cluster from its strongest flag."""
    return cluster_primary_type_of(integrate.load_labelled(spark, tables_dir, "kmeans_cluster"))


def cluster_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sized tariff package per stored k-means cluster."""
    return cluster_packages_of(integrate.load_labelled(spark, tables_dir, "kmeans_cluster"))


def subscriber_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber row with the tariff package of its stored k-means cluster."""
    return subscriber_package_of(integrate.load_golden(spark, tables_dir), tables.read_labels(spark, tables_dir))

"""Reports on the exports themselves: plan codes, countries, and subscriber keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.plans.integrate import KEY
from usage_segments.sources import tables

#: White space of any script, no-break spaces included.
SPACE = r"(?U)\s+"
OUTER_SPACE = r"(?U)\A\s+|\s+\z"

RECONCILED = ("subscriber_usage", "intl_usage", "segment_labels", "stored_vectors")


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def tariff_plan_mix_of(usage: DataFrame, labels: DataFrame) -> DataFrame:
    """Subscribers per plan code, in upper case and trimmed, and stored segment.

    Both sides are made distinct before the join, so each subscriber comes up
    once in each of its pairs and a plain count is enough.
    """
    plans = usage.select(KEY, F.upper(trimmed(F.col("tariff_plan"))).alias("plan")).distinct()
    segments = labels.select(KEY, "kmeans_cluster").distinct()
    # A null label beside a set one is a pair of its own, as in the joined rows.
    return (
        plans.join(segments, KEY, "left").groupBy("plan", "kmeans_cluster").agg(F.count(F.lit(1)).alias("subscribers"))
    )


def country_reach_of(intl: DataFrame, usage: DataFrame) -> DataFrame:
    """Subscribers per country that their lists name, known subscribers only."""
    named = intl.select(KEY, F.explode(F.split("intl_all_countries", "[,;]")).alias("piece"))
    country = F.lower(trimmed(F.regexp_replace("piece", SPACE, " ")))
    return (
        named.select(KEY, country.alias("country"))
        .where(F.col("country") != "")
        .distinct()
        .join(usage.select(KEY), KEY, "left_semi")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def source_reconciliation_of(sources: dict[str, DataFrame], base: str) -> DataFrame:
    """How the subscriber keys of each source repeat, conflict and match ``base``.

    Every source is reduced to its rows and its different rows per subscriber;
    one shuffle by subscriber then lines all sources up, and one row of sums
    answers for all of them, also for a source without rows.
    """
    counted = None
    for name, df in sources.items():
        per_key = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(KEY)
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .select(KEY, F.lit(name).alias("source"), "rows", "versions")
        )
        counted = per_key if counted is None else counted.unionByName(per_key)
    here = {name: F.col("source") == name for name in sources}
    lined_up = counted.groupBy(KEY).agg(
        *[F.max(F.when(here[name], F.col(c))).alias(f"{c}_{name}") for name in sources for c in ("rows", "versions")]
    )
    in_base = F.col(f"rows_{base}")

    def sums(name: str) -> Column:
        rows, versions = F.col(f"rows_{name}"), F.col(f"versions_{name}")
        joined = rows if name == base else in_base * F.coalesce(rows, F.lit(1))
        measures = {
            "row_count": F.sum(rows),
            "subscribers": F.count(rows),
            "repeated": F.count_if(rows > 1),
            "conflicting": F.count_if(versions > 1),
            "unknown": F.count_if(rows.isNotNull() & in_base.isNull()),
            "missing": F.count_if(rows.isNull() & in_base.isNotNull()),
            "joined_rows": F.sum(joined),
        }
        return F.struct(
            F.lit(name).alias("source"), *[F.coalesce(m, F.lit(0)).cast("long").alias(c) for c, m in measures.items()]
        )

    return lined_up.agg(F.array(*[sums(name) for name in sources]).alias("sources")).select(F.inline("sources"))


# ---------------------------------------------------------------- queries


def tariff_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers per tariff plan and stored k-means segment."""
    return tariff_plan_mix_of(tables.read_usage(spark, tables_dir), tables.read_labels(spark, tables_dir))


def country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers who called each country."""
    return country_reach_of(tables.read_intl(spark, tables_dir), tables.read_usage(spark, tables_dir))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to know about the sources' subscriber keys before joining them.

    Rows are compared as exported: a NaN and a null are different.
    """
    return source_reconciliation_of(
        {name: tables.read_exported(spark, tables_dir, name) for name in RECONCILED}, "subscriber_usage"
    )

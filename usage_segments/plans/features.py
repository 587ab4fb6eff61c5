"""Feature preparation: fill, cap, standardize, profile and sample.

The clustering features are the seven columns of
:data:`integrate.FEATURES` per golden row.  Statistics (percentile caps,
means, population deviations) are small aggregates computed in one pass each
and applied as literals, so every row-level step stays a narrow projection
inside one codegen stage, with no join back to a statistics table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.functions.stats import approx_quantiles, exact_quantiles
from usage_segments.plans import integrate
from usage_segments.plans.integrate import CAPPED_FEATURES, FEATURES, KEY

CAP_PERCENTILE = 0.99


# ---------------------------------------------------------------- statistics


def feature_caps(features: DataFrame, cols: Sequence[str] = CAPPED_FEATURES, p: float = CAP_PERCENTILE) -> dict:
    """Exact interpolated ``p`` percentile of each column (zeros included)."""
    q = exact_quantiles(features, cols, [p])
    return {c: q[(c, p)] for c in cols}


def cap_features(features: DataFrame, caps: dict) -> DataFrame:
    """Clip each capped column from above at its cap, as doubles; others pass.

    Only an upper cap: negative values (billing corrections) stay.
    """
    out = []
    for c in features.columns:
        if c in caps and caps[c] is not None:
            out.append(F.least(F.col(c).cast("double"), F.lit(float(caps[c]))).alias(c))
        elif c in caps:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return features.select(*out)


def moments(features: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = features.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standardize(features: DataFrame, cols: Sequence[str], prefix: str = "z_", stats: dict | None = None) -> DataFrame:
    """Z-score ``cols`` with population statistics; a constant column gives 0.

    Not MLlib's ``StandardScaler``, which divides by the sample deviation.
    The result keeps every non-feature column and names features
    ``prefix + name``.
    """
    stats = stats or moments(features, cols)
    out = [F.col(c) for c in features.columns if c not in cols]
    for c in cols:
        mean, sd = stats[c]
        x = F.col(c).cast("double")
        z = (x - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out.append(z.alias(prefix + c))
    return features.select(*out)


# ---------------------------------------------------------------- frames


def feature_matrix_of(golden: DataFrame) -> DataFrame:
    return integrate.feature_rows(golden, FEATURES)


def standardized_points(golden: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[DataFrame, list[str]]:
    """``subscriberid`` plus ``z_<feature>`` for ``cols`` over all given rows.

    Returns the frame and the names of its feature columns.
    """
    feats = integrate.feature_rows(golden, list(cols))
    present = [c for c in cols if c in feats.columns]
    z = standardize(feats, present)
    return z, ["z_" + c for c in present]


def sample_of(df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(size, rows)`` rows, repeatable whatever the partitioning.

    Each row gets a pseudo-random key from a seeded hash of its whole
    content; the ``size`` smallest keys are kept.  Spark plans this as
    ``TakeOrderedAndProject``: every partition keeps its own top ``size``
    and one task merges them, so the memory bound is ``size`` rows per task,
    not the table.  Identical rows share a key, so a repeated row appears at
    most as often as it occurs.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return df.withColumn("__k", key).orderBy(F.col("__k"), *[F.col(c).asc_nulls_first() for c in cols]).limit(
        int(size)
    ).drop("__k")


# ---------------------------------------------------------------- reports


def null_profile_of(golden: DataFrame) -> DataFrame:
    counts = golden.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in FEATURES]
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("null_count")) for c in FEATURES])
        ).alias("s")
    ).select("s.feature", "s.null_count")
    total = counts.select(
        F.lit("total").alias("feature"), sum((F.col(c) for c in FEATURES[1:]), F.col(FEATURES[0])).alias("null_count")
    )
    return stacked.unionByName(total)


def outlier_report_of(features: DataFrame, caps: dict) -> DataFrame:
    counts = features.agg(
        *[F.count_if(F.col(c) > F.lit(float(caps[c]))).cast("long").alias(c) for c in CAPPED_FEATURES]
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(float(caps[c])).alias("cap"),
                        F.col(c).alias("n_above"),
                    )
                    for c in CAPPED_FEATURES
                ]
            )
        ).alias("s")
    ).select("s.feature", "s.cap", "s.n_above")


def describe_of(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated) and max per column."""
    q = exact_quantiles(features, cols, [0.25, 0.5, 0.75])
    base = features.agg(
        *[
            F.struct(
                F.count(F.col(c)).alias("count"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.stddev_samp(F.col(c).cast("double")).alias("std"),
                F.min(F.col(c).cast("double")).alias("min"),
                F.max(F.col(c).cast("double")).alias("max"),
            ).alias(c)
            for c in cols
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"`{c}`.count").alias("count"),
                F.col(f"`{c}`.mean").alias("mean"),
                F.col(f"`{c}`.std").alias("std"),
                F.col(f"`{c}`.min").alias("min"),
                F.lit(q[(c, 0.25)]).cast("double").alias("p25"),
                F.lit(q[(c, 0.5)]).cast("double").alias("p50"),
                F.lit(q[(c, 0.75)]).cast("double").alias("p75"),
                F.col(f"`{c}`.max").alias("max"),
            )
            for c in cols
        ]
    )
    return base.select(F.explode(rows).alias("s")).select("s.*")


def international_share_of(golden: DataFrame) -> DataFrame:
    return golden.agg(
        F.sum("is_international_user").cast("long").alias("international_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        F.coalesce(F.col("international_rows"), F.lit(0).cast("long")).alias("international_rows"),
        "total_rows",
        F.when(F.col("total_rows") > 0, F.col("international_rows") / F.col("total_rows") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("international_pct"),
    )


# ---------------------------------------------------------------- queries


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven clustering features per golden row, null or NaN as 0."""
    return feature_matrix_of(integrate.load_golden(spark, tables_dir))


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six numeric features clipped at their exact 99th percentile; flag unchanged."""
    feats = feature_matrix_of(integrate.load_golden(spark, tables_dir))
    return cap_features(feats, feature_caps(feats))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the seven uncapped features (population statistics)."""
    z, _ = standardized_points(integrate.load_golden(spark, tables_dir))
    return z


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per clustering feature before filling, and their total."""
    return null_profile_of(integrate.load_golden(spark, tables_dir))


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature: exact 99th-percentile cap and rows strictly above it."""
    feats = feature_matrix_of(integrate.load_golden(spark, tables_dir))
    return outlier_report_of(feats, feature_caps(feats))


def approx_outlier_caps(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`outlier_report`, with one-pass sketch caps for very large
    tables (rank error about rows / accuracy); counts above are exact."""
    feats = feature_matrix_of(integrate.load_golden(spark, tables_dir))
    q = approx_quantiles(feats, CAPPED_FEATURES, [CAP_PERCENTILE], accuracy)
    return outlier_report_of(feats, {c: q[(c, CAP_PERCENTILE)] for c in CAPPED_FEATURES})


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of the seven features after filling and capping."""
    feats = feature_matrix_of(integrate.load_golden(spark, tables_dir))
    capped = cap_features(feats, feature_caps(feats))
    return describe_of(capped)


def international_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of golden rows whose subscriber is in the international export."""
    return international_share_of(integrate.load_golden(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, size: int = 10_000, seed: int = 42) -> DataFrame:
    """Repeatable uniform sample of golden rows (features filled) without replacement."""
    return sample_of(feature_matrix_of(integrate.load_golden(spark, tables_dir)), size, seed)

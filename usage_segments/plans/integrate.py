"""Golden, serving and labelled tables, and the clustering feature matrix.

Every analysis starts from one of three joins of the exports:

* **golden rows**: usage LEFT JOIN international on ``subscriberid``, plus
  ``is_international_user`` (1 when the key occurs in the international
  export at all, whatever its call count).  Unmatched rows get 0 for the
  international numbers and '' for its strings; nulls elsewhere stay.
* **serving rows**: usage LEFT JOIN international LEFT JOIN stored labels,
  every numeric null (or NaN) set to 0, strings left null, labels null when
  absent.  This is the table the reports and profiles read.
* **labelled golden rows**: golden rows INNER JOIN stored labels.

Repeated keys multiply rows on every join; nothing is deduplicated, because
the exports' repeats are part of what is measured.

None of the joins forces a strategy: the international export and the label
table both grow with the subscriber base, so Spark (and AQE at run time)
choose between a broadcast hash join and a sort-merge join from their
measured sizes.  The membership flag rides the same left join instead of a
second pass over the international export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usage_segments.sources import tables

KEY = "subscriberid"

USAGE_COLUMNS = [f.name for f in tables.USAGE_SCHEMA.fields]
INTL_COLUMNS = [f.name for f in tables.INTL_SCHEMA.fields if f.name != KEY]
LABEL_COLUMNS = ["kmeans_cluster", "dbscan_cluster"]

# The seven clustering features, in the segmentation job's order.
FEATURES = [
    "voice_total_duration_mins",
    "voice_total_calls",
    "sms_total_messages",
    "data_total_mb",
    "intl_total_calls",
    "intl_total_duration_mins",
    "is_international_user",
]
# The six numeric features that are capped; the membership flag is exempt.
CAPPED_FEATURES = FEATURES[:6]
# Features of the on-demand density clustering, in its order.
DENSITY_FEATURES = [
    "voice_total_duration_mins",
    "voice_total_calls",
    "data_total_mb",
    "sms_total_messages",
    "intl_total_calls",
]


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType))


def golden_rows(usage: DataFrame, intl: DataFrame) -> DataFrame:
    """Usage LEFT JOIN international with the membership flag (see module doc)."""
    right = intl.select(KEY, *INTL_COLUMNS, F.lit(1).alias("__matched"))
    joined = usage.join(right, KEY, "left")
    matched = F.col("__matched").isNotNull()
    cols: list[Column] = [F.col(c) for c in USAGE_COLUMNS]
    for field in tables.INTL_SCHEMA.fields:
        if field.name == KEY:
            continue
        fill = F.lit(0).cast(field.dataType) if _is_numeric(field.dataType) else F.lit("")
        cols.append(F.when(matched, F.col(field.name)).otherwise(fill).alias(field.name))
    cols.append(F.when(matched, F.lit(1)).otherwise(F.lit(0)).alias("is_international_user"))
    return joined.select(*cols)


def fill_numeric(df: DataFrame, exclude: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Null (and NaN) in every numeric column becomes 0; others are untouched.

    The subscriber key, which is never null, stays as it is: wrapped in an
    expression it would hide its partitioning from later joins and its filters
    from the scan.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in exclude or not _is_numeric(field.dataType):
            out.append(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(field.name))
        else:
            out.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
    return df.select(*out)


def serving_rows(usage: DataFrame, intl: DataFrame, labels: DataFrame) -> DataFrame:
    """Usage LEFT JOIN international LEFT JOIN labels, numeric nulls as 0.

    The 25 columns are the 18 usage columns, the five ``intl_`` columns and
    the two labels, in that order.  There is no membership flag here: the
    serving side calls a subscriber international when it has calls abroad.
    """
    joined = usage.join(intl, KEY, "left").select(KEY, *USAGE_COLUMNS[1:], *INTL_COLUMNS)
    filled = fill_numeric(joined)
    return filled.join(labels.select(KEY, *LABEL_COLUMNS), KEY, "left")


def labelled_golden_rows(golden: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Golden rows INNER JOIN stored labels, keeping rows whose label is set."""
    lab = labels.select(KEY, F.col(label_col).alias("label")).where(F.col("label").isNotNull())
    return golden.join(lab, KEY, "inner")


def feature_rows(golden: DataFrame, features: list[str] | None = None) -> DataFrame:
    """``subscriberid`` plus the clustering features, null or NaN as 0.

    Missing feature columns are skipped (the segmentation job tolerates a
    narrower export), keeping the remaining ones in order.
    """
    feats = [f for f in (features or FEATURES) if f in golden.columns]
    return fill_numeric(golden.select(KEY, *feats))


def load_golden(spark: SparkSession, tables_dir: str) -> DataFrame:
    return golden_rows(tables.read_usage(spark, tables_dir), tables.read_intl(spark, tables_dir))


def load_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_rows(
        tables.read_usage(spark, tables_dir),
        tables.read_intl(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
    )


def load_labelled(spark: SparkSession, tables_dir: str, label_col: str) -> DataFrame:
    return labelled_golden_rows(load_golden(spark, tables_dir), tables.read_labels(spark, tables_dir), label_col)

"""Population reports over the serving table.

Each report is one global aggregate: Spark computes partial aggregates in
every task and merges one row per task, so the shuffle is tiny whatever the
table size.  Shapes that are "one row per daypart" or "one row per band"
are produced from the single aggregate row with ``explode`` over a literal
array of structs, never by re-scanning the table per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.functions.columns import peak_daypart, ratio
from usage_segments.functions.stats import exact_quantiles
from usage_segments.plans import integrate
from usage_segments.plans.integrate import INTL_COLUMNS, KEY, LABEL_COLUMNS, USAGE_COLUMNS
from usage_segments.sources import sinks, tables


def _lsum(c: str) -> Column:
    """Sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0))


def _stack(row: DataFrame, items: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    """Turn one aggregate row into one output row per item."""
    structs = [F.struct(*[expr.alias(name) for name, expr in fields]) for _, fields in items]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


# ---------------------------------------------------------------- frames


def overview_of(serving: DataFrame) -> DataFrame:
    intl = F.col("intl_total_calls") > 0
    sms = F.col("sms_total_messages") > 0
    agg = serving.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct(F.when(intl, F.col(KEY))).alias("international_users"),
        F.count_if(intl).alias("intl_rows"),
        F.avg("voice_total_duration_mins").alias("avg_voice_mins"),
        F.avg("voice_total_calls").alias("avg_voice_calls"),
        _lsum("voice_total_duration_mins").alias("total_voice_mins"),
        _lsum("voice_morning_calls").alias("morning_calls"),
        _lsum("voice_evening_calls").alias("evening_calls"),
        _lsum("voice_night_calls").alias("night_calls"),
        _lsum("sms_total_messages").alias("total_sms"),
        F.avg("sms_total_messages").alias("avg_sms_per_user"),
        F.avg(F.when(sms, F.col("sms_total_messages"))).alias("active_sms"),
        F.count_if(sms).alias("sms_users"),
        F.avg("data_total_mb").alias("avg_data_mb"),
        F.avg("data_downlink_mb").alias("avg_download_mb"),
        F.avg("data_uplink_mb").alias("avg_upload_mb"),
        _lsum("data_total_mb").alias("total_mb"),
        _lsum("call_lover").alias("call_lovers"),
        _lsum("data_lover").alias("data_lovers"),
        _lsum("download_lover").alias("download_lovers"),
        _lsum("upload_lover").alias("upload_lovers"),
    )
    return agg.select(
        "total_customers",
        "international_users",
        ratio(F.col("intl_rows"), F.col("total_customers"), 100.0).alias("international_percentage"),
        "avg_voice_mins",
        "avg_voice_calls",
        "total_voice_mins",
        "morning_calls",
        "evening_calls",
        "night_calls",
        "total_sms",
        "avg_sms_per_user",
        F.coalesce(F.col("active_sms"), F.lit(0.0)).alias("avg_sms_per_active_user"),
        F.col("sms_users").cast("long").alias("sms_users"),
        "avg_data_mb",
        "avg_download_mb",
        "avg_upload_mb",
        (F.col("total_mb") / 1024.0).alias("total_data_gb"),
        F.col("call_lovers").cast("long").alias("call_lovers"),
        F.col("data_lovers").cast("long").alias("data_lovers"),
        F.col("download_lovers").cast("long").alias("download_lovers"),
        F.col("upload_lovers").cast("long").alias("upload_lovers"),
    )


def daypart_sums(serving: DataFrame) -> DataFrame:
    return serving.agg(
        _lsum("voice_morning_calls").alias("morning_calls"),
        _lsum("voice_evening_calls").alias("evening_calls"),
        _lsum("voice_night_calls").alias("night_calls"),
    )


def daypart_analysis_of(serving: DataFrame) -> DataFrame:
    s = daypart_sums(serving)
    m, e, n = F.col("morning_calls"), F.col("evening_calls"), F.col("night_calls")
    total = m + e + n
    return s.select(
        m,
        e,
        n,
        ratio(m, total, 100.0).alias("morning_pct"),
        ratio(e, total, 100.0).alias("evening_pct"),
        ratio(n, total, 100.0).alias("night_pct"),
        peak_daypart(m, e, n).alias("peak_time"),
    )


def daypart_by_user_type_of(serving: DataFrame) -> DataFrame:
    lover = F.col("call_lover")

    def part(c: str, flag: int) -> Column:
        return F.coalesce(F.sum(F.when(lover == flag, F.col(c))), F.lit(0).cast("long"))

    agg = serving.agg(
        *[
            part(c, flag).alias(f"{c}_{flag}")
            for flag in (1, 0)
            for c in ("voice_morning_calls", "voice_evening_calls", "voice_night_calls")
        ]
    )
    return _stack(
        agg,
        [
            (
                name,
                [
                    ("user_type", F.lit(name)),
                    ("morning", F.col(f"voice_morning_calls_{flag}")),
                    ("evening", F.col(f"voice_evening_calls_{flag}")),
                    ("night", F.col(f"voice_night_calls_{flag}")),
                ],
            )
            for name, flag in (("call_lovers", 1), ("others", 0))
        ],
    )


def daypart_totals_of(serving: DataFrame) -> DataFrame:
    s = daypart_sums(serving)
    return _stack(
        s,
        [
            (p, [("period", F.lit(p)), ("calls", F.col(c))])
            for p, c in (("Morning", "morning_calls"), ("Evening", "evening_calls"), ("Night", "night_calls"))
        ],
    )


def data_breakdown_of(serving: DataFrame) -> DataFrame:
    s = serving.agg(_lsum("data_downlink_mb").alias("down"), _lsum("data_uplink_mb").alias("up"))
    return _stack(
        s,
        [
            ("Download", [("type", F.lit("Download")), ("gb", F.col("down") / 1024.0)]),
            ("Upload", [("type", F.lit("Upload")), ("gb", F.col("up") / 1024.0)]),
        ],
    )


def traffic_mix_of(serving: DataFrame) -> DataFrame:
    s = serving.agg(
        _lsum("data_total_mb").alias("total_mb"),
        _lsum("data_downlink_mb").alias("download_mb"),
        _lsum("data_uplink_mb").alias("upload_mb"),
    )
    t, d, u = F.col("total_mb"), F.col("download_mb"), F.col("upload_mb")
    return s.select(
        t,
        d,
        u,
        ratio(d, t, 100.0).alias("download_pct"),
        ratio(u, t, 100.0).alias("upload_pct"),
        ratio(u, d).alias("upload_download_ratio"),
    )


def sms_adoption_of(serving: DataFrame) -> DataFrame:
    s = serving.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sms_total_messages") > 0).cast("long").alias("sms_users"),
        F.avg("sms_total_messages").alias("avg_sms_per_user"),
    )
    adoption = ratio(F.col("sms_users"), F.col("rows"), 100.0)
    avg = F.col("avg_sms_per_user")
    return s.select(
        "sms_users",
        adoption.alias("adoption_pct"),
        (F.col("rows") - F.col("sms_users")).alias("non_users"),
        (F.lit(100.0) - adoption).alias("non_user_pct"),
        (adoption < 5).alias("low_adoption_alert"),
        avg,
        F.when(avg < 1, F.lit("very low")).when(avg < 50, F.lit("moderate")).otherwise(F.lit("high")).alias("usage_level"),
    )


def sms_quartiles(serving: DataFrame) -> tuple[float, float]:
    """25th and 75th percentile of SMS over all rows, zeros included."""
    q = exact_quantiles(serving, ["sms_total_messages"], [0.25, 0.75])
    p25 = q[("sms_total_messages", 0.25)]
    p75 = q[("sms_total_messages", 0.75)]
    return (0.0 if p25 is None else p25, 0.0 if p75 is None else p75)


def sms_frequency_distribution_of(serving: DataFrame) -> DataFrame:
    p25, p75 = sms_quartiles(serving)
    sms = F.col("sms_total_messages")
    active = sms > 0
    s = serving.agg(
        F.count_if(active).cast("long").alias("a"),
        F.count_if(active & (sms > p75)).cast("long").alias("high"),
        F.count_if(active & (sms > p25) & (sms <= p75)).cast("long").alias("medium"),
        F.count_if(active & (sms <= p25)).cast("long").alias("low"),
    )
    a = F.col("a")
    est_high = F.floor(a * 0.25).cast("long")
    est_medium = F.floor(a * 0.35).cast("long")
    return _stack(
        s,
        [
            ("High", [("band", F.lit("High")), ("estimated_users", est_high), ("measured_users", F.col("high"))]),
            ("Medium", [("band", F.lit("Medium")), ("estimated_users", est_medium), ("measured_users", F.col("medium"))]),
            ("Low", [("band", F.lit("Low")), ("estimated_users", a - est_high - est_medium), ("measured_users", F.col("low"))]),
        ],
    )


def usage_context_of(serving: DataFrame) -> DataFrame:
    s = serving.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("intl_total_calls") > 0).cast("long").alias("international_users"),
        _lsum("voice_total_calls").alias("total_calls"),
        F.avg("voice_total_calls").alias("avg_calls"),
        _lsum("voice_total_duration_mins").alias("total_mins"),
        F.avg("voice_total_duration_mins").alias("avg_mins"),
        _lsum("voice_morning_calls").alias("morning"),
        _lsum("voice_evening_calls").alias("evening"),
        _lsum("voice_night_calls").alias("night"),
        _lsum("sms_total_messages").alias("total_sms"),
        F.avg("sms_total_messages").alias("avg_sms"),
        _lsum("data_total_mb").alias("total_mb"),
        F.avg("data_total_mb").alias("avg_mb"),
        _lsum("data_downlink_mb").alias("down_mb"),
        _lsum("data_uplink_mb").alias("up_mb"),
    )
    base = s.select(
        "customers",
        "international_users",
        ratio(F.col("international_users"), F.col("customers"), 100.0).alias("international_pct"),
        "total_calls",
        "avg_calls",
        "total_mins",
        "avg_mins",
        "morning",
        "evening",
        "night",
        "total_sms",
        "avg_sms",
        "total_mb",
        "avg_mb",
        (F.col("total_mb") / 1024.0).alias("total_gb"),
        (F.col("down_mb") / 1024.0).alias("download_gb"),
        (F.col("up_mb") / 1024.0).alias("upload_gb"),
    )

    def num(c: str, digits: int = 2) -> Column:
        return F.coalesce(F.format_number(F.col(c).cast("double"), digits), F.lit("n/a"))

    sheet = F.concat_ws(
        "\n",
        F.concat(F.lit("Subscribers: "), num("customers", 0)),
        F.concat(F.lit("International callers: "), num("international_users", 0), F.lit(" ("), num("international_pct"), F.lit("%)")),
        F.concat(F.lit("Voice calls: "), num("total_calls", 0), F.lit(" total, "), num("avg_calls"), F.lit(" per subscriber")),
        F.concat(F.lit("Voice minutes: "), num("total_mins"), F.lit(" total, "), num("avg_mins"), F.lit(" per subscriber")),
        F.concat(
            F.lit("Calls by daypart: morning "), num("morning", 0), F.lit(", evening "), num("evening", 0),
            F.lit(", night "), num("night", 0),
        ),
        F.concat(F.lit("SMS: "), num("total_sms", 0), F.lit(" total, "), num("avg_sms"), F.lit(" per subscriber")),
        F.concat(F.lit("Data: "), num("total_mb"), F.lit(" MB total, "), num("avg_mb"), F.lit(" MB per subscriber")),
        F.concat(
            F.lit("Data volume: "), num("total_gb"), F.lit(" GB, of which download "), num("download_gb"),
            F.lit(" GB and upload "), num("upload_gb"), F.lit(" GB"),
        ),
    )
    return base.withColumn("fact_sheet", sheet)


SERVING_COLUMNS = [KEY, *USAGE_COLUMNS[1:], *INTL_COLUMNS, *LABEL_COLUMNS]


def table_info_of(serving: DataFrame) -> DataFrame:
    names = list(serving.columns)
    return serving.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def lookup_of(serving: DataFrame, ids) -> DataFrame:
    """Serving rows of the given subscribers, every match kept.

    ``ids`` is a list (pushed to the Parquet scan as an ``In`` filter, which
    prunes row groups of a key-sorted table) or a one-column DataFrame of
    keys (a left semi join, broadcast when small).
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("long").alias(KEY)).distinct()
        return serving.join(keys, KEY, "left_semi")
    return serving.where(F.col(KEY).isin([int(i) for i in ids]))


# ---------------------------------------------------------------- queries


def overview_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline metrics over the serving table."""
    return overview_of(integrate.load_serving(spark, tables_dir))


def daypart_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and share per daypart, and the peak daypart."""
    return daypart_analysis_of(integrate.load_serving(spark, tables_dir))


def daypart_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daypart call totals of call-lover subscribers versus the others."""
    return daypart_by_user_type_of(integrate.load_serving(spark, tables_dir))


def daypart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: total calls per daypart."""
    return daypart_totals_of(integrate.load_serving(spark, tables_dir))


def data_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: total download and upload volume in GB."""
    return data_breakdown_of(integrate.load_serving(spark, tables_dir))


def traffic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload and download shares of all data, and their ratio."""
    return traffic_mix_of(integrate.load_serving(spark, tables_dir))


def sms_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS adoption, non-users, a low-adoption alert and the usage level."""
    return sms_adoption_of(integrate.load_serving(spark, tables_dir))


def sms_frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active SMS senders split into High, Medium and Low: estimate and measurement."""
    return sms_frequency_distribution_of(integrate.load_serving(spark, tables_dir))


def usage_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage fact sheet: totals and means with a text summary."""
    return usage_context_of(integrate.load_serving(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of the serving table."""
    return table_info_of(integrate.load_serving(spark, tables_dir))


def subscriber_lookup(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Serving rows of a list of subscribers.

    Without ``ids``, looks up every subscriber that holds a stored embedding:
    the set a similarity search can return.
    """
    serving = integrate.load_serving(spark, tables_dir)
    if ids is None:
        ids = tables.read_vectors(spark, tables_dir).select(KEY)
    return lookup_of(serving, ids)


def serving_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the serving table, laid out for lookup by key.

    Writes a new snapshot (rows range-partitioned and sorted by
    ``subscriberid``) and returns it read back from storage.
    """
    root = root or sinks.output_root(spark)
    path = sinks.publish(integrate.load_serving(spark, tables_dir), root, "serving_table", key=KEY)
    return spark.read.parquet(path)


def cluster_report_export(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Export the k-means cluster summary as ``clusters_<yyyyMMdd_HHmm>.csv``.

    Returns the exported rows, read back from the written CSV with the
    summary's schema.
    """
    from usage_segments.plans.segments import cluster_summary_of

    at = at or dt.datetime.now(dt.timezone.utc)
    summary = cluster_summary_of(integrate.load_serving(spark, tables_dir), "kmeans_cluster")
    folder = f"{(root or sinks.output_root(spark)).rstrip('/')}/reports/{sinks.new_version()}"
    path = sinks.write_csv_report(summary, folder, "clusters", at)
    return spark.read.schema(summary.schema).option("header", True).csv(path)

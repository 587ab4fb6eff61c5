"""Boundary cases of the rules, on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from usage_segments.functions.columns import MINUTE_TIERS, peak_daypart, snap_to_tier
from usage_segments.plans import features, reports, segments


def test_cap_at_interpolated_99th(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 2, 3, 100])], "subscriberid long, x double")
    caps = features.feature_caps(df, ["x"])
    assert caps["x"] == pytest.approx(96.12)
    assert features.cap_features(df, caps).where(F.col("x") < 100).count() == 5


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 3.0, 7.0)], "subscriberid long, a double, b double")
    rows = features.standardize(df, ["a", "b"]).orderBy("subscriberid").collect()
    assert [r.z_a for r in rows] == [-1.0, 1.0]
    assert [r.z_b for r in rows] == [0.0, 0.0]


def test_peak_daypart_ties(spark):
    df = spark.createDataFrame([(5, 5, 1), (1, 5, 5), (0, 0, 0), (1, 2, 3)], "m long, e long, n long")
    got = [r.p for r in df.select(peak_daypart(F.col("m"), F.col("e"), F.col("n")).alias("p")).collect()]
    assert got == ["Morning", "Evening", "Morning", "Night"]


def test_snap_to_tier_nearest_earlier_on_tie(spark):
    df = spark.createDataFrame([(0.0,), (75.0,), (75.1,), (9999.0,), (None,)], "x double")
    got = [r.t for r in df.select(snap_to_tier(F.col("x"), MINUTE_TIERS).alias("t")).collect()]
    assert got == [50, 50, 100, 5000, 50]


def _serving(spark, rows):
    cols = (
        "subscriberid long, voice_total_duration_mins double, voice_total_calls long, voice_avg_duration_mins double, "
        "voice_morning_calls long, voice_evening_calls long, voice_night_calls long, sms_total_messages long, "
        "data_total_mb double, data_downlink_mb double, data_uplink_mb double, call_lover int, data_lover int, "
        "download_lover int, upload_lover int, tariff_plan string, home_region string, extracted_at timestamp, "
        "intl_total_calls long, intl_total_duration_mins double, intl_countries_called long, intl_top_country string, "
        "intl_all_countries string, kmeans_cluster int, dbscan_cluster int"
    )
    base = [0.0, 0, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0, 0, 0, 0, "PRE-STD-30", "x", None, 0, 0.0, 0, None, None, None, None]
    out = []
    for i, overrides in enumerate(rows):
        r = [i] + base[:]
        for k, v in overrides.items():
            r[cols.split(", ").index(next(c for c in cols.split(", ") if c.startswith(k + " ")))] = v
        out.append(tuple(r))
    return spark.createDataFrame(out, cols)


def test_sms_estimate_split(spark):
    rows = [{"sms_total_messages": i + 1} for i in range(10)]
    got = {r.band: r.estimated_users for r in reports.sms_frequency_distribution_of(_serving(spark, rows)).collect()}
    assert got == {"High": 2, "Medium": 3, "Low": 5}


def test_summary_share_counts_unlabelled_rows(spark):
    rows = [{"kmeans_cluster": 0}, {"kmeans_cluster": 0}, {"kmeans_cluster": 1}, {}]
    got = {r.cluster_id: r.percentage for r in segments.cluster_summary_of(_serving(spark, rows), "kmeans_cluster").collect()}
    assert got == {0: 50.0, 1: 25.0}


def test_cohort_bands(spark):
    summary = spark.createDataFrame(
        [(0, 1, 0.0, 100.0, 100.0), (1, 1, 9.0, 120.0, 49.0)],
        "cluster_id int, size long, avg_voice_mins double, avg_data_mb double, avg_sms double",
    )
    got = {
        (r.metric): (round(r.delta_pct, 6), r.band)
        for r in segments.cohort_compare_of(summary).where("cluster_a = 0").collect()
    }
    assert got == {"avg_voice_mins": (0.0, "similar"), "avg_data_mb": (20.0, "similar"), "avg_sms": (-51.0, "major")}


def test_primary_type_threshold_and_ties(spark):
    prof = spark.createDataFrame(
        [(0, 20.0, 20.0, 20.0, 20.0), (1, 40.0, 40.0, 10.0, 10.0)],
        "label int, call_lover double, data_lover double, upload_lover double, download_lover double",
    )
    name, _ = segments.primary_type_exprs()
    renamed = prof.select("label", *[F.col(c).alias(f"pct_{c}") for c in prof.columns[1:]])
    got = [r.t for r in renamed.select(name.alias("t")).orderBy("label").collect()]
    assert got == ["General User", "Call User"]

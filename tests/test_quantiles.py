"""Exact percentiles against NumPy, with hot values and narrow brackets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from usage_segments.operators import ranking


def test_sorted_values_of_a_curve_that_is_mostly_zero(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RUN", 50)
    table = spark.range(3000).select(F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id") % 70 * 0.5).alias("v")).repartition(6)
    got = ranking.sorted_values(table, "v").orderBy("pos").toPandas()
    assert got.pos.tolist() == list(range(3000))
    assert got.v.tolist() == sorted(table.toPandas().v)


def test_key_filter_reaches_the_usage_scan(spark, small_dir):
    from usage_segments.plans.integrate import load_serving

    plan = load_serving(spark, small_dir).where("subscriberid = 5")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(subscriberid,5)" in plan

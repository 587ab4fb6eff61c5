"""Queries on small exports, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from usage_segments.plans import exports, integrate, segments
from usage_segments.plans.current import current_golden, refreshed_labels, upsell_targets_of
from usage_segments.sources import tables
from usage_segments.sources.csv_files import UNREADABLE, read_csv, write_csv

DAY = dt.datetime(2026, 3, 1, 12, 30, 15, 123456)


def frame(spark, schema, rows):
    """Rows given as dicts; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def usage(spark, *rows):
    return frame(spark, tables.USAGE_SCHEMA, [{"extracted_at": DAY, **r} for r in rows])


def intl(spark, *rows):
    return frame(spark, tables.INTL_SCHEMA, rows)


def labels(spark, *pairs):
    return frame(spark, tables.LABELS_SCHEMA, [{"subscriberid": s, "kmeans_cluster": k} for s, k in pairs])


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_plan_codes_fold_case_and_outer_space(spark):
    plans = ["pre-1", " PRE-1\t", " Pre-1", None, "  ", "a b"]
    use = usage(spark, *[{"subscriberid": i, "tariff_plan": p} for i, p in enumerate(plans)], {"subscriberid": 0, "tariff_plan": "PRE-1"})
    got = exports.tariff_plan_mix_of(use, labels(spark, (0, 1), (0, 1), (0, 2), (1, 1), (3, None), (99, 1)))
    expected = [("PRE-1", 1, 2), ("PRE-1", 2, 1), ("PRE-1", None, 1), (None, None, 1), ("", None, 1), ("A B", None, 1)]
    assert found(got) == sorted(expected, key=repr)


def test_countries_count_known_subscribers_once(spark):
    lists = [(1, "Turkey, türkiye;TURKEY"), (1, "turkey"), (2, " South  Africa ;;"), (3, None), (9, "Turkey")]
    got = exports.country_reach_of(
        intl(spark, *[{"subscriberid": s, "intl_all_countries": c} for s, c in lists]),
        usage(spark, {"subscriberid": 1}, {"subscriberid": 1}, {"subscriberid": 2}, {"subscriberid": 3}),
    )
    assert found(got) == [("south africa", 1), ("turkey", 1), ("türkiye", 1)]


def test_reconciliation_tells_copies_from_conflicts(spark):
    nan = float("nan")
    use = usage(spark, *[{"subscriberid": s, "data_total_mb": mb} for s, mb in [(1, nan), (1, nan), (2, 1.0), (2, None), (3, 0.0)]])
    lab = labels(spark, (1, 0), (1, 1), (1, 1), (7, 0))
    sources = {"use": use, "labels": lab, "none": labels(spark)}
    assert found(exports.source_reconciliation_of(sources, "use")) == [
        ("labels", 4, 2, 1, 1, 1, 2, 9),
        ("none", 0, 0, 0, 0, 0, 3, 5),
        ("use", 5, 3, 2, 1, 0, 0, 5),
    ]


def test_every_row_gets_its_segments_package(spark):
    use = usage(
        spark,
        {"subscriberid": 1, "data_total_mb": 1024.0, "voice_total_duration_mins": 100.0, "call_lover": 1},
        {"subscriberid": 1, "data_total_mb": 3072.0, "voice_total_duration_mins": None, "call_lover": 1},
        {"subscriberid": 2, "data_total_mb": 9.0},
    )
    calls = intl(spark, {"subscriberid": 1, "intl_total_calls": 2, "intl_total_duration_mins": 20.0})
    got = segments.subscriber_package_of(integrate.golden_rows(use, calls), labels(spark, (1, 4), (2, None)))
    # 2 GB, 100 and 20 minutes on average, each plus a fifth: 2.4, 120 and 24.
    package = (1, 4, "Call User", 2.0, 100, 0, 20, True)
    assert found(got) == [package, package, (2, None, *[None] * 6)]


def test_targets_use_more_than_their_package(spark):
    old = DAY - dt.timedelta(days=1)
    use = usage(
        spark,
        {"subscriberid": 1, "data_total_mb": 2048.0, "sms_total_messages": 50},
        {"subscriberid": 1, "data_total_mb": 2048.0, "sms_total_messages": 50},
        {"subscriberid": 1, "data_total_mb": 9999.0, "sms_total_messages": 999, "extracted_at": old},
        {"subscriberid": 2, "data_total_mb": 9999.0},
    )
    golden = current_golden(use, intl(spark, {"subscriberid": 1, "intl_total_duration_mins": 3.5}))
    package = Row(cluster_id=4, data_package_gb=1.0, call_minutes_package=50, sms_package=50, international_addon_mins=0)
    got = upsell_targets_of(golden, labels(spark, (1, 4), (1, 4), (2, None)), spark.createDataFrame([package]))
    assert found(got) == [(1, 4, "data", 2.0, 1.0, 1.0), (1, 4, "international", 3.5, 0.0, 3.5)]


def test_unclear_labels_follow_the_nearest_centre(spark):
    amounts = [(1, 0.0), (2, 1.0), (3, 10.0), (4, 2.0), (5, 9.0), (6, 5.5)]
    golden = current_golden(usage(spark, *[{"subscriberid": s, "data_total_mb": mb} for s, mb in amounts]), intl(spark))
    stored = labels(spark, (1, 7), (1, 7), (1, None), (2, 7), (3, 3), (5, 7), (5, 3), (99, 3))
    assert found(refreshed_labels(golden, stored)) == [
        (1, 7, "kept"),
        (2, 7, "kept"),
        (3, 3, "kept"),
        (4, 7, "assigned"),
        (5, 3, "assigned"),
        (6, 3, "assigned"),
    ]
    assert {tuple(r)[1:] for r in refreshed_labels(golden, labels(spark)).collect()} == {(None, "assigned")}


# Made up for this test: everything that CSV has to quote.
ODD_TEXTS = ['a,"b"', "back\\slash\\", "two\nlines", "cr\r\nlf", "  spaces ", '"', "\\\"", "#x", "Ünï", "\t"]


def test_csv_keeps_every_value(spark, tmp_path):
    rows = [{"subscriberid": i, "tariff_plan": t, "home_region": t, "data_total_mb": 0.1 + i / 3} for i, t in enumerate(ODD_TEXTS)]
    sent = usage(spark, *rows, {"subscriberid": 99, "tariff_plan": None})
    write_csv(sent, str(tmp_path / "sent"))
    got = read_csv(spark, str(tmp_path / "sent"), tables.USAGE_SCHEMA)
    assert found(got) == sorted(((*r, None) for r in sent.collect()), key=repr)


def test_golden_table_is_the_same_from_csv(spark, small_dir, tmp_path):
    read = {}
    for name in ("subscriber_usage", "intl_usage"):
        write_csv(tables.read_table(spark, small_dir, name), str(tmp_path / name))
        read[name] = read_csv(spark, str(tmp_path / name), tables.SCHEMAS[name]).drop(UNREADABLE)
    from_csv = integrate.golden_rows(read["subscriber_usage"], read["intl_usage"]).replace("", None)
    assert found(from_csv) == found(integrate.load_golden(spark, small_dir).replace("", None))

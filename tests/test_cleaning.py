"""Column functions on small hand-built rows, including blank, null and malformed cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C


def _apply(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = _apply(spark, ["  a b ", "　x ", None, "   ", "\tA\n"], C.clean_text)
    assert got == ["a b", "x", "", "", "A"]
    assert _apply(spark, got, C.clean_text) == got


def test_clean_text_looks_at_both_ends_of_a_named_column(spark):
    values = ["a b", "!~", "\u3000a", "a\u00a0", "\x1fa", "a\u2028", "é a", "a é ", " ", "", None, "州"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.clean_text("v")).collect()]
    assert got == ["a b", "!~", "a", "a", "a", "a", "é a", "a é", "", "", "", "州"]


def test_parse_money(spark):
    got = _apply(spark, ["$1,234.50", "(12.50)", "￥8", "(-5)", "€5", "", None, "nan", "1e5", " 3 "],
                 lambda c: C.parse_money(c).cast("double"))
    assert got == [1234.5, -12.5, 8.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0]


def test_parse_number(spark):
    got = _apply(spark, ["2.0", "0", "", "1,000", "two", None, "-3"], lambda c: C.parse_number(c, 1).cast("double"))
    assert got == [2.0, 0.0, 1.0, 1.0, 1.0, 1.0, -3.0]
    assert _apply(spark, ["21%", "n/a", "0.2"], lambda c: C.parse_number(c, None).cast("double")) == [None, None, 0.2]


VALUES = ["Mar 31, 2025 11:15:12 PM PDT", "Aug 4, 2025 9:48:36 AM PST", "7/30/2025 10:16:36 PM",
          "07/03/2025 12:05:00 am", "2025-09-08 21:53:11", "2025/10/9 7:08", "2025-02-30 10:00:00", "junk", None,
          "", "13/01/2025 10:00:00 AM"]
EXPECTED = [dt.datetime(2025, 3, 31, 23, 15, 12), dt.datetime(2025, 8, 4, 9, 48, 36),
            dt.datetime(2025, 7, 30, 22, 16, 36), dt.datetime(2025, 7, 3, 0, 5), dt.datetime(2025, 9, 8, 21, 53, 11),
            dt.datetime(2025, 10, 9, 7, 8), None, None, None, None, None]


def test_parse_timestamp_utc_session(spark):
    assert _apply(spark, VALUES, C.parse_timestamp) == EXPECTED


def test_timestamp_noon_midnight_and_zones(spark):
    got = _apply(spark, ["Jan 2, 2026 12:05:06AM PMST", "1/2/2026 12:05:06 pm", "1/2/2026 0:05:06 AM", "1/2/2026 13:05:06 PM", "2026/1/2 3:04"], C.parse_timestamp)
    assert got == [dt.datetime(2026, 1, 2, 0, 5, 6), dt.datetime(2026, 1, 2, 12, 5, 6), None, None, dt.datetime(2026, 1, 2, 3, 4)]


def test_timestamp_matches_each_shape_at_most_twice(spark):
    assert str(C.parse_timestamp("v")).count("{4}") == 8


def test_parse_timestamp_other_session_zone(spark):
    # A zone with daylight saving: 2026-03-08 02:30 does not exist there, yet the wall clock is kept.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _apply(spark, VALUES + ["Mar 8, 2026 2:30:00 AM PST"], C.parse_timestamp) == \
            EXPECTED + [dt.datetime(2026, 3, 8, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_key_keeps_null(spark):
    df = spark.createDataFrame([("Mar 31, 2025 11:15:12 PM PDT",), ("junk",)], "v string")
    assert [r[0] for r in df.select(C.month_key(C.parse_timestamp("v"))).collect()] == ["2025-03", None]


def test_clean_and_standardize_sku(spark):
    assert _apply(spark, ["700-fba", "700-FBM-FBA", "700-FBMX", " 12-FBM ", None], C.clean_sku) == \
        ["700", "700-FBM", "700-FBMX", "12", ""]
    assert _apply(spark, ["700.0", "700.00", "700.5", " 9.0 ", None], C.standardize_sku) == \
        ["700", "700.00", "700.5", "9", ""]


def test_batch_tokens(spark):
    got = _apply(spark, ["A1，B2 合并C3/", "合并", None, "X;Y；Z、W", " , "], C.batch_tokens)
    assert got == [["A1", "B2", "C3"], [], [], ["X", "Y", "Z", "W"], []]


@pytest.mark.parametrize("raw, code", [("california", "CA"), ("加州", "CA"), ("D.C.", "DC"), ("N.Y.", "NY"),
                                       ("pr", "pr"), ("广东", "广东"), ("Ontario", ""), ("加利福尼亚州", ""),
                                       ("ＣＡ", "ＣＡ"), ("  texas ", "TX"), (None, ""), ("华盛顿特区", "DC"),
                                       ("华盛顿", "WA"), ("new york", "NY")])
def test_normalize_state(spark, raw, code):
    assert _apply(spark, [raw], C.normalize_state) == [code]


def test_zero_small(spark):
    got = _apply(spark, [0.009, -0.009, None, 0.01, 12.345, -0.01], C.zero_small_double, "v double")
    assert got == [0.0, 0.0, 0.0, 0.01, 12.345, -0.01]


def test_canonical_platform(spark):
    assert _apply(spark, ["tik tok", "amazon ", "eBay", "TEMU", None], C.canonical_platform) == \
        ["TikTok", "Amazon", "eBay", "Temu", ""]


def test_product_title_and_bucket(spark):
    df = spark.createDataFrame([("sea_SALT", "90g", "M1"), ("sea salt", "", "M1"), ("Other", "", "M2"),
                                ("lime", "40g", "unknown"), ("other", " ", "M3"), ("hot  spicy", "6 x 40g", "M4")],
                               "flavor string, pack string, master string")
    got = [r[0] for r in df.select(C.product_title("flavor", "pack", "master")).collect()]
    assert got == ["Sea Salt 90g", "Unmapped SKU", "Unmapped SKU", "Unmapped SKU", "Unmapped SKU", "Hot Spicy 6 x 40g"]
    assert _apply(spark, [None, " ", "NaN", "Other", "Mango ", "unmatched"], C.bucket_unmapped) == \
        ["Unmapped SKU", "Unmapped SKU", "Unmapped SKU", "Unmapped SKU", "Mango ", "Unmapped SKU"]


def test_ratio_and_progress(spark):
    df = spark.createDataFrame([(5.0, 10.0), (5.0, 0.0), (30.0, 10.0), (1.0, None)], "a double, b double")
    got = df.select(C.ratio("a", "b").alias("r")).select("r", C.progress("r")).collect()
    assert [tuple(r) for r in got] == [(0.5, 0.5), (None, 0.0), (3.0, 1.0), (None, 0.0)]


def test_parse_month(spark):
    assert _apply(spark, ["2026-05-01", "2026/5/1", "2026-05", "junk", "2026-13-01"], C.parse_month) == \
        ["2026-05", "2026-05", "2026-05", None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_do_not_depend_on_the_session_zone(spark, zone):
    cases = {
        "Mar 31, 2025 11:15:12 PM PDT": "2025-03-31 23:15:12", "Mar 9, 2025 2:5:7 AM PST": "2025-03-09 02:05:07",
        "2026-3-5 9:5:7": "2026-03-05 09:05:07", "2026/3/5 9:5": "2026-03-05 09:05:00", "3/05/2026 12:00:00 AM": "2026-03-05 00:00:00",
        "March 31, 2025 11:15:12 PM PDT": None, "3/5/2026 9:05:07 AM PST": None, "2026-13-01 00:00:00": None, "soon": None,
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", C.parse_timestamp("raw").cast("string").alias("v")).collect()
        assert {r.raw: r.v for r in rows} == cases
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

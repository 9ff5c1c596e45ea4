"""Jobs that watch over the mart, against plain versions of their rules on small made-up rows."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F

from marketmart.operators import analysis
from marketmart.schemas import FACT_ORDER, RAW
from marketmart.sources import drift

from helpers import raw_table


def test_refunds_find_the_last_sale_before_them(spark):
    chance, rows = random.Random(4), []
    for i in range(400):
        at = datetime(2026, 5, 1) + timedelta(hours=12 * chance.randrange(12))
        rows.append({"source_file": chance.choice("ab"), "row_no": i, "type": chance.choice(["Order", " order", "Refund", "Transfer"]),
                     "order_id": chance.choice("123"), "sku": chance.choice(["7", "7-FBA", None]), "product_sales": str(i),
                     "date_time": f"{at:%b} {at.day}, {at:%Y} {at.hour % 12 or 12}:00:00 {at:%p} PDT" if chance.random() < 0.9 else "tbd", "at": at})
        rows[-1]["at"] = at if rows[-1]["date_time"] != "tbd" else None
    want = {}
    for r in rows:
        if r["type"] == "Refund":
            same = [s for s in rows if s["type"].strip().lower() == "order" and s["order_id"] == r["order_id"] and (s["sku"] is None) == (r["sku"] is None)
                    and s["at"] and r["at"] and s["at"] <= r["at"]]
            sale = max(same, key=lambda s: (s["at"], s["source_file"], s["row_no"]), default=None)
            want[r["row_no"]] = (sale["source_file"], sale["row_no"], float(sale["row_no"]), (r["at"] - sale["at"]).days) if sale else (None,) * 4
    got = analysis.refund_matches(raw_table(spark, "amazon_settlement", rows)).collect()
    assert {r.row_no: (r.sale_file, r.sale_row_no, r.sold, r.days) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("window", [4, 5])
def test_alerts_leave_the_band_of_the_days_before(spark, window):
    chance, start = random.Random(1), datetime(2026, 2, 20, 23)
    orders = [("Amazon", d, chance.choice([0.1, 0.2, 10.0, 100.0])) for d in range(60) for _ in range(chance.randrange(3))]
    orders += [("Temu", d, 1.0) for d in range(3)]
    row = lambda i, p, d, gmv: {"platform": p, "order_id": str(i), "order_date": start + timedelta(days=d) if d is not None else None, "gmv_incl_shipping_tax": gmv}
    data = [row(i, *o) for i, o in enumerate(orders + [("Amazon", None, 5.0)])]
    table = spark.createDataFrame([tuple(r.get(f.name) for f in FACT_ORDER) for r in data], FACT_ORDER)
    sums = Counter()
    for p, d, gmv in orders:
        sums[p, d] += round(gmv * 10)
    days = [d for p, d in sums if p == "Amazon"]
    series, want = [sums["Amazon", d] for d in range(min(days), max(days) + 1)], {}
    for i in range(window, len(series)):
        past = series[i - window:i]
        expected = median(past)
        if abs(series[i] - expected) > 2 * median(abs(x - expected) for x in past):
            want[(start + timedelta(days=min(days) + i)).date()] = (series[i] / 10, expected / 10, "high" if series[i] > expected else "low")
    got = {r.day: (r.gmv, r.expected, r.direction) for r in analysis.gmv_alerts(table, window, 2).collect()}
    assert want and {day: found[2] for day, found in got.items()} == {day: found[2] for day, found in want.items()}
    assert all(got[k][:2] == pytest.approx(want[k][:2]) for k in want)


def test_rows_delivered_again_count_once(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 2, None), ("c", 1, None), ("c", 2, "")]
    table = spark.createDataFrame(rows, "source_file string, row_no long, cell string")
    got = sorted((r.source_file, r.row_no) for r in analysis.delivered_once(table).collect())
    assert got == [("a", 1), ("a", 2), ("b", 2), ("c", 2)]


def test_cube_has_all_subtotals_and_close_order_counts(spark):
    lines = [(chance % 2 and "Amazon" or "Temu", [None, "2026-01", "2026-02"][chance % 3], ["", "Bars"][chance % 5 > 2], str(chance % 700), 0.1)
             for chance in range(3000)]
    table = spark.createDataFrame(lines, "platform string, month string, product_family string, order_id string, gmv_incl_shipping_tax double")
    got = {(r.level, r.platform, r.month, r.product_family): (r.gmv, r.orders) for r in analysis.gmv_cube(analysis.gmv_cells(table)).collect()}
    names, want = ("platform", "month", "product_family"), {}
    for use in product([0, 1], repeat=3):
        for line in lines:
            key = (",".join(n for n, u in zip(names, use) if u), *[v if u else None for v, u in zip(line, use)])
            want.setdefault(key, []).append(line[3])
    assert set(got) == set(want)
    for key, orders in want.items():
        assert got[key][0] == pytest.approx(len(orders) * 0.1, abs=1e-9)
        assert abs(got[key][1] - len(set(orders))) <= max(1, 0.05 * len(set(orders)))


def test_suggestions_equal_a_comparison_of_all_names(spark):
    chance, words = random.Random(3), ["Bar", "oat", "6x40g", "pack", "garlic", "sea", "salt", "chips"]
    name = lambda: ", ".join(chance.choices(words, k=chance.randrange(1, 6)))
    skus = [("Temu", f"S{i}", name()) for i in range(60)] + [("Temu", "S1", name()), ("Temu", "S2", None), ("Amazon", "none", "zzz"), ("Amazon", "m", "zzz")]
    offers = [(f"E{i % 30}", name()) for i in range(45)] + [("other", "zzz")]
    sku_names = spark.createDataFrame(skus, "platform string, clean_platform_sku string, name string")
    mapping = spark.createDataFrame([("Amazon", "m", "E3"), ("Amazon", "none", "gone")], "platform string, clean_platform_sku string, erp_sku string")
    candidates = spark.createDataFrame([(f"E{i}",) for i in range(30)], "erp_sku string")
    got = analysis.suggest_erp_sku(sku_names.select("platform", "clean_platform_sku").distinct(), sku_names, candidates,
                                   spark.createDataFrame(offers, "erp_sku string, name string"), mapping).collect()
    split, want = lambda text: set(re.split(r"[\s,]+", (text or "").lower())) - {""}, {("Amazon", "m", "E3", "mapping", 1.0)}
    for p, s in {(p, s) for p, s, _ in skus} - {("Amazon", "m")}:
        ranks = {}
        for e, offer in offers[:-1]:
            both = [len(split(n) & split(offer)) for q, t, n in skus if (q, t) == (p, s)]
            ranks[e] = max(ranks.get(e, (0, 0)), max((b / len(split(offer)), b) for b in both))
        best = max(ranks.values())
        want |= {(p, s, e, "name", r[0]) for e, r in ranks.items() if r == best} if best[0] >= 0.5 else {(p, s, None, None, None)}
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_only_names_of_skus_in_question_are_cut_into_words(spark, monkeypatch):
    kept, materialize = [], analysis.materialize
    monkeypatch.setattr(analysis, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    names = spark.createDataFrame([("Amazon", "1", "red tea"), ("Amazon", "1", "red tea"), ("Amazon", "2", "green tea")],
                                  "platform string, clean_platform_sku string, name string")
    offered = spark.createDataFrame([("E1", "Red Tea")], "erp_sku string, name string")
    mapping = spark.createDataFrame([], "platform string, clean_platform_sku string, erp_sku string")
    got = analysis.suggest_erp_sku(names.filter("clean_platform_sku = '1'").select("platform", "clean_platform_sku").distinct(),
                                   names, offered.select("erp_sku"), offered, mapping)
    assert [tuple(r) for r in got.collect()] == [("Amazon", "1", "E1", "name", 1.0)]
    assert [tuple(r) for r in kept[0].collect()] == [("Amazon", "1", "red tea")]


def test_cells_that_join_to_the_same_text_are_not_copies(spark):
    rows = spark.createDataFrame([("a", 1, "1:x", "y"), ("b", 1, "1", ":xy"), ("c", 1, None, "-"), ("d", 1, "-", None), ("e", 1, "-", None)],
                                 "source_file string, row_no long, p string, q string")
    assert sorted(r.source_file for r in analysis.delivered_once(rows).collect()) == ["a", "b", "c", "d"]


def test_unknown_headers_keep_their_cells(spark):
    a, b = "d/Amazon settlement 2026-05.csv", "d/Amazon settlement 2026-06.csv"
    data = [(a, None, None, 0, ["Order ID", " Gift Note ", "", "gift note"]), (a, None, None, 1, ["1", "hi", "x", " "]), (a, None, None, 2, ["2", None, None, "ho"]),
            (b, None, None, 0, ["Order ID", "sku"]), (b, None, None, 1, ["3", "7"])]
    path = f"{tempfile.mkdtemp(prefix='mm-drift-')}/cells"
    got = drift.header_drift_of(spark, spark.createDataFrame(data, RAW["export_rows"]), path).collect()
    assert [tuple(r) for r in got] == [("amazon", "gift note", 1, 2, a, a, 2)]
    late = drift.fill_from_kept(spark.read.parquet(path), "amazon", "note", "Gift Note")
    assert sorted((r.row_no, r.value) for r in late.collect()) == [(1, "hi"), (2, "ho")]

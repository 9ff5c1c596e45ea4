"""Mart build, write/read round trip and incremental refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketmart.operators import feeds
from marketmart.plans import queries, store
from marketmart.plans.queries import inputs
from marketmart.schemas import FEED_TABLES, MART_TABLES
from marketmart.session import METHOD_LIMIT
from marketmart.sources.tables import Landed

from conftest import rows
from helpers import FakeLanded, raw_table


def _counts(spark, mart, version):
    return {r.table_name: r.row_count for r in store.row_counts(spark, mart, version).collect()}


def test_build_then_load_round_trip(spark, small):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    counts = _counts(spark, mart_dir, store.build_mart(spark, Landed(spark, small), mart_dir))
    assert set(counts) == set(MART_TABLES)
    loaded = store.load_mart(spark, Landed(spark, small), mart_dir)
    for name in MART_TABLES:
        assert loaded[name].count() == counts[name]
        assert loaded[name].schema == MART_TABLES[name]
    expected = inputs(spark, small).fact_order().toPandas()
    assert rows(loaded["fact_order"].toPandas()) == rows(expected)
    assert os.path.isdir(os.path.join(mart_dir, "reports", "unmatched_sku"))
    written = os.path.join(mart_dir, "fact_product", f"version={store.versions(spark, mart_dir)[0]}")
    assert any(p.startswith("month=") for p in os.listdir(written))
    # A second build replaces the first instead of appending.
    again = _counts(spark, mart_dir, store.build_mart(spark, Landed(spark, small), mart_dir))
    assert again == counts


def test_builds_run_in_methods_that_the_jvm_compiles(spark, small, monkeypatch):
    name, used, write = METHOD_LIMIT[0], set(), store.Draft.write

    def noted(draft, *args, **kwargs):
        used.add(spark.conf.get(name))
        return write(draft, *args, **kwargs)

    monkeypatch.setattr(store.Draft, "write", noted)
    before = spark.conf.get(name)
    store.build_mart(spark, FakeLanded(spark, {}), tempfile.mkdtemp(prefix="mm-mart-"))
    assert used == {METHOD_LIMIT[1]} and spark.conf.get(name) == before != METHOD_LIMIT[1]


def test_mapping_texts_are_cleaned_before_the_join(spark):
    mapping = spark.createDataFrame([("Amazon", "1", " E1 ", " "), ("Amazon", "2", None, "M2")],
                                    "platform string, clean_platform_sku string, erp_sku string, master_sku string")
    lines = spark.createDataFrame([("Amazon", "1", "", ""), ("Amazon", "2", " own ", ""), ("Amazon", "3", None, None)], mapping.schema)
    mapped = feeds.map_sku(lines, mapping)
    assert sorted(tuple(r) for r in mapped.select("erp_sku", "master_sku", "mapped").collect()) == [
        ("", "", False), ("E1", "", True), ("own", "M2", True)]
    after_join = mapped._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "_m_erp" in after_join and "trim(coalesce(_m_erp" not in after_join


def test_expansion_reads_the_stored_product_fact(spark, small, monkeypatch):
    read, write = {}, store.Draft.write

    def noted(draft, name, rows, *args, **kwargs):
        read[name] = rows.inputFiles()
        write(draft, name, rows, *args, **kwargs)

    monkeypatch.setattr(store.Draft, "write", noted)
    store.build_mart(spark, Landed(spark, small), tempfile.mkdtemp(prefix="mm-mart-"), record=False)
    # Its rows lie by month already, so they need not be gathered again.
    assert any("/fact_product/version=" in f for f in read["product_expanded"])
    assert not any("/_lines/" in f for f in read["product_expanded"])


def test_load_builds_when_absent(spark, small):
    mart_dir = os.path.join(tempfile.mkdtemp(prefix="mm-mart-"), "mart")
    loaded = store.load_mart(spark, Landed(spark, small), mart_dir)
    assert loaded["fact_order"].count() > 0
    assert "unit_economics" in loaded


def _subset_folder(spark, small: str, keep_every: int) -> str:
    """A landed folder holding only some source files of each feed (the rest arrive later)."""
    out = tempfile.mkdtemp(prefix="mm-landed-")
    for f in os.listdir(small):
        name = f[:-len(".parquet")]
        df = spark.read.parquet(os.path.join(small, f))
        if name in FEED_TABLES:
            files = sorted(r[0] for r in df.select("source_file").distinct().collect())
            df = df.filter(F.col("source_file").isin(files[::keep_every]))
        df.write.parquet(os.path.join(out, f))
    return out


def test_incremental_refresh_equals_full_build(spark, small):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    early = _subset_folder(spark, small, 2)
    store.refresh_mart(spark, Landed(spark, early), mart_dir)
    counts = _counts(spark, mart_dir, store.refresh_mart(spark, Landed(spark, small), mart_dir))
    full_dir = tempfile.mkdtemp(prefix="mm-mart-")
    full = _counts(spark, full_dir, store.build_mart(spark, Landed(spark, small), full_dir))
    assert counts == full
    for name in ("fact_order", "fact_product", "product_expanded", "unmatched_sku"):
        got = store.read_mart_table(spark, mart_dir, name).toPandas()
        want = store.read_mart_table(spark, full_dir, name).toPandas()
        assert rows(got) == rows(want), name
    # Nothing new: nothing changes.
    assert _counts(spark, mart_dir, store.refresh_mart(spark, Landed(spark, small), mart_dir)) == full


def _with_extra_file(spark, small: str, date_text: str) -> str:
    """A landed folder with one more Amazon file whose lines (made up for the test) all fall in one month."""
    out = tempfile.mkdtemp(prefix="mm-landed-")
    for f in os.listdir(small):
        df = spark.read.parquet(os.path.join(small, f))
        if f == "amazon_settlement.parquet":
            first = sorted(r[0] for r in df.select("source_file").distinct().collect())[0]
            extra = (df.filter(F.col("source_file") == first)
                     .withColumn("source_file", F.lit("amazon/extra_2031.csv"))
                     .withColumn("order_id", F.concat(F.lit("X-"), F.col("order_id")))
                     .withColumn("date_time", F.lit(date_text)))
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(out, f))
    return out


def test_refresh_clears_a_month_left_empty(spark, small):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    before = _with_extra_file(spark, small, "May 5, 2031 1:00:00 PM PDT")
    after = _with_extra_file(spark, small, "Jun 5, 2031 1:00:00 PM PDT")
    store.build_mart(spark, Landed(spark, before), mart_dir)
    store.refresh_mart(spark, Landed(spark, after), mart_dir)
    full_dir = tempfile.mkdtemp(prefix="mm-mart-")
    store.build_mart(spark, Landed(spark, after), full_dir)
    for name in ("fact_product", "fact_order", "product_expanded"):
        got = store.read_mart_table(spark, mart_dir, name)
        assert got.filter(F.col("month") == "2031-05").count() == 0, name
        assert rows(got.toPandas()) == rows(store.read_mart_table(spark, full_dir, name).toPandas()), name


def test_refresh_drops_the_lines_of_a_withdrawn_file(spark, small):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    store.build_mart(spark, Landed(spark, _with_extra_file(spark, small, "May 5, 2031 1:00:00 PM PDT")), mart_dir)
    store.refresh_mart(spark, Landed(spark, small), mart_dir)
    for name in ("fact_product", "fact_order"):
        assert store.read_mart_table(spark, mart_dir, name).filter(F.col("order_id").startswith("X-")).count() == 0


def _landed(spark, files: dict[str, list[dict]], temu: list[dict] = ()) -> FakeLanded:
    """Landed tables with made-up Amazon rows per file, and made-up Temu settlement rows."""
    date = {"date_time": "May 5, 2026 1:00:00 PM PDT", "type": "Order", "quantity": "1"}
    rows = [{"source_file": f, "row_no": i, **date, **r} for f, rs in files.items() for i, r in enumerate(rs, 1)]
    return FakeLanded(spark, {"amazon_settlement": raw_table(spark, "amazon_settlement", rows),
                              "temu_settlement": raw_table(spark, "temu_settlement", list(temu))})


def _orders(spark, mart: str, version=None) -> dict[str, float]:
    return {r.order_id: r.gmv_product for r in store.read_mart_table(spark, mart, "fact_order", version).collect()}


A, B, CHANGED = [{"order_id": "A1", "product_sales": "10"}], [{"order_id": "B1", "product_sales": "20"}], [{"order_id": "B1", "product_sales": "99"}]


@pytest.mark.parametrize("by_name", [False, True])
def test_a_file_delivered_again_without_data_rows_loses_its_orders(spark, by_name):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    store.build_mart(spark, _landed(spark, {"a.csv": A, "b.csv": B}), mart_dir)
    changed = spark.createDataFrame([("amazon_settlement", "b.csv")], "table string, source_file string") if by_name else None
    store.refresh_mart(spark, _landed(spark, {"a.csv": A, "b.csv": [{"type": "Transfer"}]}), mart_dir, changed_files=changed)
    assert _orders(spark, mart_dir) == {"A1": 10.0}
    assert store.read_mart_table(spark, mart_dir, "fact_product").count() == 1


def test_reports_build_the_mart_once_for_any_kind_of_path(spark, small, monkeypatch):
    built = []
    build = store.build_mart
    monkeypatch.setattr(store, "build_mart", lambda *a, **k: built.append(a) or build(*a, **k))
    folder = f"file://{_subset_folder(spark, small, 3)}"
    assert queries.business_overview(spark, folder).count() == 1
    assert queries.platform_summary(spark, folder).count() > 0
    assert len(built) == 1


def test_months_are_written_in_few_files(spark, small):
    mart_dir = tempfile.mkdtemp(prefix="mm-mart-")
    store.build_mart(spark, Landed(spark, small), mart_dir)
    for name in ("fact_product", "fact_order", "product_expanded"):
        files = [len([f for f in names if f.endswith(".parquet")]) for at, _, names in os.walk(os.path.join(mart_dir, name))
                 if "month=" in at]
        assert files and max(files) == 1, name

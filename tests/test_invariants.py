"""Plan and result invariants: native expressions only, partitioning-independent, schemas kept."""

from __future__ import annotations

from marketmart.operators import feeds, mart, temu
from marketmart.operators.mart import MartInputs
from marketmart.schemas import FACT_ORDER, FACT_PRODUCT, PRODUCT_EXPANDED
from marketmart.sources.tables import Landed

from conftest import rows
from helpers import FakeLanded


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_run_no_python(spark, small):
    m = MartInputs(Landed(spark, small))
    for df in (m.fact_order(), m.product_expanded(), feeds.to_product_lines(m.temu)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fill_down_window_is_partitioned_by_file(spark, small):
    lines = temu.fill_down_order_id(Landed(spark, small)["temu_settlement"])
    plan = _plan(lines)
    assert "Window" in plan and "source_file" in plan and "_fill_bucket" in plan


def test_result_does_not_depend_on_partitioning(spark, small):
    got = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            got.append(rows(MartInputs(Landed(spark, small)).fact_order().toPandas()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got[0] == got[1]


def test_lookups_keep_row_counts(spark, small):
    m = MartInputs(Landed(spark, small))
    base = feeds.amazon_base(m.landed["amazon_settlement"])
    mapped = feeds.map_sku(base, m.mapping_dim)
    attached = feeds.attach_sku_master(mapped, m.master_dim)
    assert base.count() == mapped.count() == attached.count()


def _layout(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_empty_inputs_keep_schemas(spark):
    m = MartInputs(FakeLanded(spark, {}))
    for df, schema in ((m.fact_product(), FACT_PRODUCT), (m.fact_order(), FACT_ORDER),
                       (m.product_expanded(), PRODUCT_EXPANDED)):
        assert _layout(df.schema) == _layout(schema)
        assert df.count() == 0


def test_quarantine_round_trip(spark, small, tmp_path):
    L = Landed(spark, small)
    issues = mart.feed_issues(L["amazon_settlement"], L["tiktok_orders"], L["temu_settlement"])
    written = mart.write_quarantine(issues, str(tmp_path / "quarantine"))
    assert rows(written.toPandas()) == rows(issues.toPandas())
    report = mart.feed_validation_report(written)
    assert {r.issue for r in report.collect()} <= {"bad_date", "bad_money", "bad_quantity", "blank_sku",
                                                    "unknown_state"}


def test_source_lineage_lists_each_file_once(spark):
    def feed(*files):
        return spark.createDataFrame([(f,) for f in files], "source_file string")

    found = mart.source_lineage(feed("in/b.csv", "in/a.csv", "old/a.csv", None), feed(), feed("x; y.xlsx"), spark, "in/dims", "missing")
    listed = {r.area: r.files for r in found.collect()}
    assert listed == {"Amazon": "a.csv; b.csv", "TikTok": "", "Temu": "x; y.xlsx", "Config": "in/dims", "Unmatched SKU": "missing"}
    assert found.filter("rule is null or rule = ''").count() == 0

"""The Temu flow on a small worked example: bridge, fallback, per-file money and allocation."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketmart.operators import dimensions as D, feeds, mart, temu
from marketmart.operators.mart import MartInputs
from marketmart.sources.tables import Landed

from helpers import FakeLanded, raw_table

SETTLED = "temu/Temu 已结算 2026-05 000.csv"
UNSETTLED = "temu/Temu unsettled 2026-05 000.csv"


def _landed(spark):
    # Made-up order and warehouse ids for the test.
    settlement = raw_table(spark, "temu_settlement", [
        {"source_file": SETTLED, "row_no": 1, "sku_code": "Q0", "quantity": "1", "sales_proceeds": "99"},
        {"source_file": SETTLED, "row_no": 2, "po_number": "PO-1", "sku_code": "A", "quantity": "1",
         "sales_proceeds": "20", "sales_reversal": "-4", "shipping_proceeds": "3"},
        {"source_file": SETTLED, "row_no": 3, "sku_code": "B", "quantity": "3"},
        {"source_file": SETTLED, "row_no": 4, "po_number": "PO-2", "sku_code": "E1", "quantity": "2",
         "sales_proceeds": "8", "shipping_proceeds": "1"},
        {"source_file": SETTLED, "row_no": 5, "po_number": " PO-3 ", "sku_code": "E1", "quantity": "1",
         "sales_proceeds": "16"},
        {"source_file": SETTLED, "row_no": 6, "po_number": "", "sku_code": "ZZ", "quantity": "1"},
        {"source_file": UNSETTLED, "row_no": 1, "po_number": "PO-2", "sku_code": "E1", "quantity": "2",
         "sales_proceeds": "$4.00"},
    ])
    order_info = raw_table(spark, "temu_order_info", [
        {"source_file": "oi.csv", "row_no": 1, "batch_order_ids": "WB1，WB2", "order_id": "PO-1", "province": "加州",
         "order_created_time": "2026-05-02 10:00:00"},
        {"source_file": "oi.csv", "row_no": 2, "batch_order_ids": "WB4", "order_id": "PO-4", "province": "nan",
         "order_created_time": "2026/5/3 9:30"},
        {"source_file": "oi.csv", "row_no": 3, "batch_order_ids": "合并", "order_id": "PO-2", "province": "",
         "order_created_time": None},
    ])
    warehouse_orders = raw_table(spark, "warehouse_orders", [
        {"source_file": "wh.xlsx", "row_no": 1, "order_reference": " WB1", "warehouse_order_id": "GC1"},
        {"source_file": "wh.xlsx", "row_no": 2, "order_reference": "WB2", "warehouse_order_id": "GC2"},
        {"source_file": "wh.xlsx", "row_no": 3, "order_reference": "WB2", "warehouse_order_id": "GC2"},
        {"source_file": "wh.xlsx", "row_no": 4, "order_reference": "WB4", "warehouse_order_id": "GC4"},
        {"source_file": "wh.xlsx", "row_no": 5, "order_reference": None, "warehouse_order_id": "GC9"},
    ])
    warehouse_products = raw_table(spark, "warehouse_products", [
        {"source_file": "wh.xlsx", "row_no": 1, "warehouse_order_id": "GC1", "erp_sku": "E1", "quantity": "1"},
        {"source_file": "wh.xlsx", "row_no": 2, "warehouse_order_id": "GC2", "erp_sku": "E2.0", "quantity": "3"},
        {"source_file": "wh.xlsx", "row_no": 3, "warehouse_order_id": "GC2", "erp_sku": "E2", "quantity": "7"},
        {"source_file": "wh.xlsx", "row_no": 4, "warehouse_order_id": "GC4", "erp_sku": "E1", "quantity": "5"},
        {"source_file": "wh.xlsx", "row_no": 5, "warehouse_order_id": "GC9", "erp_sku": "E9", "quantity": "1"},
    ])
    master = raw_table(spark, "sku_master", [
        {"row_no": 1, "erp_sku": "E1", "master_sku": "M1", "product_family": "Chips", "flavor": "salt", "pack_size": "5oz"},
        {"row_no": 2, "erp_sku": "E2", "master_sku": "", "flavor": "lime", "pack_size": "40g"},
    ])
    return FakeLanded(spark, {"temu_settlement": settlement, "temu_order_info": order_info,
                              "warehouse_orders": warehouse_orders, "warehouse_products": warehouse_products,
                              "sku_master": master})


def test_temu_fact_worked_example(spark):
    m = MartInputs(_landed(spark))
    got = (feeds.to_product_lines(m.temu)
           .select("source_file", "order_id", "platform_sku", "erp_sku", "master_sku", "quantity", "gmv_product",
                   "shipping_revenue", "gmv_incl_shipping_tax", "state", "settlement_status", "product_family")
           .collect())
    assert sorted(tuple(r) for r in got) == sorted([
        (SETTLED, "PO-1", "A + B", "E1", "M1", 1.0, 5.0, 0.75, 5.75, "CA", "Settled", "Chips"),
        (SETTLED, "PO-1", "A + B", "E2", "E2", 3.0, 15.0, 2.25, 17.25, "CA", "Settled", "Chips"),
        (SETTLED, "PO-2", "E1", "E1", "M1", 2.0, 10.0, 1.0, 11.0, "", "Settled", "Chips"),
        (SETTLED, "PO-3", "E1", "E1", "M1", 1.0, 10.0, 0.0, 10.0, "", "Settled", "Chips"),
        (SETTLED, "PO-3", "ZZ", "", "", 1.0, 10.0, 0.0, 10.0, "", "Settled", ""),
        (UNSETTLED, "PO-2", "E1", "E1", "M1", 2.0, 5.0, 0.0, 5.0, "", "Unsettled", "Chips"),
    ])


def test_order_money_is_conserved(spark):
    m = MartInputs(_landed(spark))
    fin = temu.temu_order_financials(temu.temu_lines(m.landed["temu_settlement"]))
    check = mart.money_conservation_check(fin, mart.publish(m.temu, feeds.to_product_lines(m.temu).schema))
    assert check.filter(~F.col("ok")).count() == 0
    assert check.filter(F.col("components") < 1).count() == 0


def test_bridge_first_quantity_and_pruning(spark):
    L = _landed(spark)
    bridge = temu.order_sku_bridge(L["temu_order_info"], L["warehouse_orders"], L["warehouse_products"])
    got = {(r.order_id, r.batch_id, r.erp_sku, r.quantity) for r in bridge.collect()}
    # E2.0 and E2 are the same SKU after repair; the first listed quantity wins.
    assert ("PO-1", "WB2", "E2", 3.0) in got and ("PO-1", "WB2", "E2", 7.0) not in got
    assert ("PO-2", None, None, None) in got
    comps = {(r.order_id, r.erp_sku): r.quantity for r in temu.bridge_components(bridge).collect()}
    assert comps == {("PO-1", "E1"): 1.0, ("PO-1", "E2"): 3.0, ("PO-4", "E1"): 5.0}
    attrs = {r.order_id: (r.state, r.order_date is None) for r in temu.bridge_order_attrs(bridge).collect()}
    assert attrs["PO-1"] == ("CA", False) and attrs["PO-4"] == ("", False) and attrs["PO-2"] == ("", True)


def test_bridge_joins_run_once(spark, small):
    L = Landed(spark, small)
    bridge = temu.order_sku_bridge(L["temu_order_info"], L["warehouse_orders"], L["warehouse_products"])
    # Readers of the pruned bridge go back to its stored rows, not to the exports.
    assert bridge.count() > 0 and not bridge.inputFiles()


def test_empty_warehouse_means_no_bridge(spark):
    L = _landed(spark)
    empty = spark.createDataFrame([], L["warehouse_products"].schema)
    bridge = temu.order_sku_bridge(L["temu_order_info"], L["warehouse_orders"], empty)
    assert bridge.count() == 0


def test_bundle_expansion_repeat_and_allocate(spark):
    line = raw_table(spark, "amazon_settlement", [
        {"source_file": "a.csv", "row_no": 1, "date_time": "May 1, 2026 1:00:00 PM PDT", "order_id": "O-1",
         "sku": "BDL-1-FBA", "quantity": "2", "product_sales": "30", "total": "30", "type": "Order",
         "settlement_id": "1"}])
    bundles = raw_table(spark, "bundle_components", [
        {"row_no": 1, "platform": "Amazon ", "platform_sku": "BDL-1", "erp_sku": "BDL-1", "bundle_sku": "V1",
         "bundle_name": "Pair", "component_erp_sku": "E1", "component_qty": "1"},
        {"row_no": 2, "platform": "Amazon", "platform_sku": "BDL-1", "erp_sku": "BDL-1.0", "bundle_sku": "V1",
         "bundle_name": "Pair", "component_erp_sku": "E2", "component_qty": "2.0"}])
    master = raw_table(spark, "sku_master", [{"row_no": 1, "erp_sku": "E1", "master_sku": "M1", "flavor": "salt"}])
    m = MartInputs(FakeLanded(spark, {"amazon_settlement": line, "bundle_components": bundles, "sku_master": master}))
    fact = m.fact_product()
    rep = mart.product_expanded(fact, m.bundle_dim, m.master_dim).orderBy("analysis_erp_sku").collect()
    assert [(r.analysis_erp_sku, r.analysis_quantity, r.gmv_product, r.is_bundle, r.master_sku) for r in rep] == \
        [("E1", 2.0, 30.0, True, "M1"), ("E2", 4.0, 30.0, True, None)]
    alloc = mart.product_expanded(fact, D.bundle_dim(bundles), m.master_dim, "allocate").orderBy("analysis_erp_sku")
    assert [r.gmv_product for r in alloc.collect()] == [10.0, 20.0]

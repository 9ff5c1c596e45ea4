"""Net proceeds, open orders, products bought together and quarantined rows on small worked examples."""

from __future__ import annotations

from marketmart.functions import cleaning as C
from marketmart.operators import analysis, mart
from marketmart.operators.mart import MartInputs

from helpers import FakeLanded, raw_table

# All orders, SKUs and amounts here are made up for the tests.


def test_amazon_net_proceeds_add_up_to_the_totals(spark):
    day = "2026-05-03 10:00:00"
    rows = [
        {"type": "Order", "order_id": "A1", "sku": "X", "product_sales": "100", "shipping_credits": "5", "selling_fees": "-15", "total": "90"},
        {"type": " refund ", "order_id": "A1", "sku": "X", "product_sales": "(40)", "total": "-40"},
        {"type": "Service Fee", "other_transaction_fees": "-7.5", "total": "-7.5"},
        {"type": "TRANSFER", "total": "-1,000"},
    ]
    amazon = raw_table(spark, "amazon_settlement", [{"source_file": "a.csv", "row_no": i, "date_time": day, **r} for i, r in enumerate(rows)])
    dims = MartInputs(FakeLanded(spark, {}))
    got = {r.master_sku: tuple(r) for r in analysis.amazon_net_proceeds(amazon, dims.mapping_dim, dims.master_dim).collect()}
    assert got == {"X": ("2026-05", "X", 65.0, -40.0, -15.0, 50.0, 50 / 65), "": ("2026-05", "", 0.0, 0.0, -7.5, -7.5, None)}


def test_temu_open_orders_leave_out_settled_ones(spark):
    def line(file, no, order, sales, back=None):
        return {"source_file": file, "row_no": no, "po_number": order, "quantity": "1", "sales_proceeds": sales, "sales_reversal": back}

    settlement = raw_table(spark, "temu_settlement", [
        line("Temu paid.csv", 1, "P1", "5"),
        line("Temu unsettled 1.csv", 1, "P1", "5"), line("Temu unsettled 1.csv", 2, "P2", "9", "-2"), line("Temu unsettled 1.csv", 3, None, "1")])
    info = raw_table(spark, "temu_order_info", [
        {"source_file": "i.csv", "row_no": i, "order_id": o, "order_created_time": t}
        for i, (o, t) in enumerate([("P2", "2026-05-02 00:00:00"), ("P2", "2026-05-01 00:00:00"), ("P3", None), (" ", None), ("P1", None)])])
    got = sorted((r.order_id, r.source_file, r.status, str(r.order_date), r.amount_due) for r in analysis.temu_open_orders(settlement, info).collect())
    assert got == [("P2", "Temu unsettled 1.csv", "unsettled", "2026-05-01 00:00:00", 8.0), ("P3", None, "missing", "None", None)]


def test_bought_together_counts_each_order_once(spark):
    orders = {("Amazon", "1"): "aab", ("Amazon", "2"): "ab", ("Temu", "1"): "bc", ("Temu", "2"): "a", ("Temu", "3"): " "}
    lines = spark.createDataFrame([(p, o, s) for (p, o), skus in orders.items() for s in skus], "platform string, order_id string, master_sku string")
    got = sorted(map(tuple, analysis.bought_together(lines).collect()))
    assert got == [("a", "b", 2, 3, 3, 2 * 4 / 9), ("b", "c", 1, 3, 1, 4 / 3)]
    assert analysis.bought_together(lines.limit(0)).count() == 0


def test_quarantined_rows_name_the_cells(spark, tmp_path):
    row = {"source_file": "a.csv", "row_no": 1, "order_id": "A1", "sku": None, "quantity": "1",
           "product_sales": " x ", "shipping_credits": "€5", "order_state": "NY"}
    tables = [raw_table(spark, "amazon_settlement", [row, row]), raw_table(spark, "tiktok_orders", []), raw_table(spark, "temu_settlement", [])]
    written = mart.write_quarantine(mart.feed_issues(*tables), str(tmp_path / "quarantine"))
    got = {r.issue: (r.fields, r.cells) for r in written.collect()}
    assert written.count() == 2
    assert got == {"bad_money": (["product_sales", "shipping_credits"], [" x ", "€5"]), "blank_sku": (["sku"], [None])}


def test_numbers_keep_all_decimals(spark):
    cells = spark.createDataFrame([("0.12345678",)], "c string")
    assert tuple(cells.select(C.parse_money("c", "double"), C.parse_number("c", 1, "double")).first()) == (0.12345678, 0.12345678)

"""Temu: settlement files to allocated, enriched product lines.

A Temu settlement file lists an order id only on the order's first line and
money usually only there too, so the job works at order grain per file:

1. `temu_lines` fills the order id down each file (`fill_down`, bucketed).
2. `temu_order_financials` sums lines per (file, order) into order money.
3. The order-to-SKU bridge resolves each order through batch ids, warehouse
   orders and warehouse products (`order_sku_bridge`).
4. `choose_components` takes bridge components where an order has any, else the
   settlement lines themselves (`fallback_components`).
5. `allocate_order_money` splits each order's money over its components.

Every step is keyed by `source_file` as well as `order_id`, so settled and
unsettled money never mix and an order only gets components in files it is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart import rules
from marketmart.functions import cleaning as C
from marketmart.operators.feeds import PLATFORM_RANK, attach_sku_master, map_sku
from marketmart.operators.relational import broadcast_if_small, fill_down, first_non_blank, keep_first, materialize

ORDER_KEYS = ["source_file", "order_id"]


def fill_down_order_id(settlement: DataFrame) -> DataFrame:
    """Settlement rows with the order id carried down continuation rows within each file.

    Rows before a file's first order id are dropped; ids never cross files.
    """
    filled = fill_down(settlement, C.nullif_blank("po_number"), "order_id", ["source_file"], "row_no")
    return filled.filter(F.col("order_id").isNotNull())


def temu_lines(settlement: DataFrame) -> DataFrame:
    """Settlement lines: order id, SKU, quantity, the four money fields and the file's status."""
    return fill_down_order_id(settlement).select(
        "source_file", "row_no", "order_id",
        C.clean_text("sku_code").alias("platform_sku"),
        C.parse_number("quantity", 1).alias("quantity"),
        C.parse_money("sales_proceeds").alias("sales"),
        C.parse_money("sales_reversal").alias("sales_reversal"),
        C.parse_money("shipping_proceeds").alias("shipping"),
        C.parse_money("shipping_reversal").alias("shipping_reversal"),
        C.settlement_status_of("source_file").alias("settlement_status"))


def _sku_label(sku: Column | str) -> Column:
    t = C.clean_text(sku)
    return F.array_join(F.array_sort(F.collect_set(F.when((t != "") & (F.lower(t) != "nan"), t))), " + ")


def temu_order_financials(lines: DataFrame, sales_factor: str = rules.TEMU_SALES_FACTOR) -> DataFrame:
    """Order money per (file, order): sales net of reversals x factor, shipping net of reversals.

    `abs` applies to the summed reversals; each amount passes through zero_small.
    Also `_first_row`, the order's first line in the file.
    """
    sums = lines.groupBy(*ORDER_KEYS).agg(
        F.sum("quantity").alias("quantity"),
        _sku_label("platform_sku").alias("platform_sku"),
        F.sum("sales").alias("_s"), F.sum("sales_reversal").alias("_sr"),
        F.sum("shipping").alias("_h"), F.sum("shipping_reversal").alias("_hr"),
        F.max("settlement_status").alias("settlement_status"),
        F.min("row_no").alias("_first_row"))
    gmv = C.zero_small(((F.col("_s") - F.abs("_sr")) * F.lit(sales_factor).cast(C.NUMBER)).cast(C.NUMBER))
    ship = C.zero_small((F.col("_h") - F.abs("_hr")).cast(C.NUMBER))
    return (sums.withColumn("gmv_product", gmv).withColumn("shipping_revenue", ship)
            .withColumn("gmv_incl_shipping_tax",
                        C.zero_small((F.col("gmv_product") + F.col("shipping_revenue")).cast(C.NUMBER)))
            .select(*ORDER_KEYS, "platform_sku", F.col("quantity").cast(C.NUMBER).alias("quantity"),
                    "gmv_product", "shipping_revenue", "gmv_incl_shipping_tax", "settlement_status", "_first_row"))


# ---------------------------------------------------------------------------
# Order-to-SKU bridge

def order_info_rows(order_info: DataFrame) -> DataFrame:
    return order_info.select(
        "source_file", "row_no", C.clean_text("order_id").alias("order_id"),
        F.col("batch_order_ids").alias("batch_ids"), F.col("province").alias("state"),
        C.parse_timestamp("order_created_time").alias("order_date"))


def warehouse_order_rows(warehouse_orders: DataFrame) -> DataFrame:
    return warehouse_orders.select(
        "source_file", "row_no", C.clean_text("order_reference").alias("reference"),
        C.clean_text("warehouse_order_id").alias("warehouse_order"))


def warehouse_product_rows(warehouse_products: DataFrame) -> DataFrame:
    return warehouse_products.select(
        "source_file", "row_no", C.clean_text("warehouse_order_id").alias("warehouse_order"),
        C.standardize_sku("erp_sku").alias("erp_sku"),
        C.parse_number("quantity", 1).cast("double").alias("quantity"))


def bridge_inputs(order_info: DataFrame, warehouse_orders: DataFrame, warehouse_products: DataFrame) -> DataFrame:
    """The three bridge inputs in one table, one row per input row, with a `kind` column."""
    oi = order_info_rows(order_info).withColumn("kind", F.lit("order_info"))
    wo = warehouse_order_rows(warehouse_orders).withColumn("kind", F.lit("warehouse_orders"))
    wp = warehouse_product_rows(warehouse_products).withColumn("kind", F.lit("warehouse_products"))
    cols = ["kind", "source_file", "row_no", "order_id", "batch_ids", "state", "order_date", "reference",
            "warehouse_order", "erp_sku", "quantity"]
    return oi.unionByName(wo, allowMissingColumns=True).unionByName(wp, allowMissingColumns=True).select(*cols)


def distinct_rows(rows: DataFrame, data_cols: list[str]) -> DataFrame:
    """Exact repeats of `data_cols` removed (nulls equal), keeping the first (source_file, row_no)."""
    first = F.min(F.struct("source_file", "row_no")).alias("_first")
    return (rows.groupBy(*data_cols).agg(first)
            .select(*data_cols, F.col("_first.source_file").alias("source_file"),
                    F.col("_first.row_no").alias("row_no")))


def distinct_warehouse_rows(warehouse_orders: DataFrame, warehouse_products: DataFrame) -> DataFrame:
    wo = distinct_rows(warehouse_order_rows(warehouse_orders), ["reference", "warehouse_order"])
    wp = distinct_rows(warehouse_product_rows(warehouse_products), ["warehouse_order", "erp_sku", "quantity"])
    return (wo.withColumn("kind", F.lit("warehouse_orders"))
            .unionByName(wp.withColumn("kind", F.lit("warehouse_products")), allowMissingColumns=True)
            .select("kind", "reference", "warehouse_order", "erp_sku", "quantity", "source_file", "row_no"))


def _all_present(*tables: DataFrame) -> DataFrame:
    """One row `_k = 0` when every table has a row, else no row (evaluated lazily)."""
    flag = None
    for t in tables:
        one = t.select(F.lit(0).alias("_k")).limit(1)
        flag = one if flag is None else flag.join(one, "_k", "inner")
    return flag


def _spread(key: str, *row: str) -> Column:
    """A join key whose blanks become texts that match nothing and differ by row, so that they don't meet in one task."""
    return F.when(F.col(key) != "", F.col(key)).otherwise(F.concat(F.lit("\0"), F.xxhash64(*row).cast("string")))


def bridge_rows(order_info: DataFrame, warehouse_orders: DataFrame, warehouse_products: DataFrame) -> DataFrame:
    """The bridge before pruning: one row per (order, batch, warehouse order, SKU), first wins.

    Each order-info row gives one row per batch id token (one null token when none);
    tokens match warehouse orders by reference, warehouse orders match product rows.
    Blank or null keys never match. `_pos` orders rows by order-info position, then
    warehouse positions. Empty when any input is empty.
    """
    present = F.broadcast(_all_present(order_info, warehouse_orders, warehouse_products))
    order_info = order_info.withColumn("_k", F.lit(0)).join(present, "_k", "left_semi").drop("_k")
    oi = order_info_rows(order_info)
    tokens = oi.select(
        "order_id", "state", "order_date",
        F.col("source_file").alias("_oi_file"), F.col("row_no").alias("_oi_row"),
        F.posexplode_outer(
            F.when(F.size(C.batch_tokens("batch_ids")) > 0, C.batch_tokens("batch_ids"))
            .otherwise(F.array(F.lit(None).cast("string")))).alias("_tok_pos", "batch_id"))
    wo = (distinct_rows(warehouse_order_rows(warehouse_orders), ["reference", "warehouse_order"])
          .filter(F.col("reference") != "")
          .select("reference", "warehouse_order", F.col("source_file").alias("_wo_file"),
                  F.col("row_no").alias("_wo_row")))
    wp = (distinct_rows(warehouse_product_rows(warehouse_products), ["warehouse_order", "erp_sku", "quantity"])
          .filter(F.col("warehouse_order") != "")
          .select(F.col("warehouse_order").alias("_wp_order"), "erp_sku", "quantity",
                  F.col("source_file").alias("_wp_file"), F.col("row_no").alias("_wp_row")))
    row = ("_oi_file", "_oi_row", "_tok_pos")
    j = tokens.withColumn("_key", _spread("batch_id", *row)).join(wo, F.col("_key") == F.col("reference"), "left")
    j = j.withColumn("_key", _spread("warehouse_order", *row)).join(wp, F.col("_key") == F.col("_wp_order"), "left")
    j = j.select("order_id", "batch_id", "warehouse_order", "erp_sku", "quantity", "state", "order_date",
                 F.struct("_oi_file", "_oi_row", "_tok_pos", "_wo_file", "_wo_row", "_wp_file", "_wp_row")
                 .alias("_pos"))
    return keep_first(j, ["order_id", "batch_id", "warehouse_order", "erp_sku"], ["_pos"])


def _has_sku(c: str = "erp_sku") -> Column:
    return C.clean_text(c) != ""


def prune_counts(bridge: DataFrame) -> DataFrame:
    """Per order: bridge rows with and without an ERP SKU, and how many SKU-less rows pruning drops."""
    counted = bridge.groupBy("order_id").agg(
        F.count(F.when(_has_sku(), 1)).alias("sku_rows"),
        F.count(F.when(~_has_sku(), 1)).alias("blank_rows"))
    return (counted.withColumn("bridged", F.col("sku_rows") > 0)
            .withColumn("dropped_rows", F.when(F.col("bridged"), F.col("blank_rows")).otherwise(F.lit(0)).cast("long")))


def prune_bridge(bridge: DataFrame) -> DataFrame:
    """Drop an order's SKU-less rows when the order has any row with a SKU."""
    with_sku = bridge.filter(_has_sku())
    sku_orders = with_sku.select("order_id").distinct()
    without = bridge.filter(~_has_sku()).join(sku_orders, "order_id", "left_anti")
    return with_sku.unionByName(without)


def order_sku_bridge(order_info: DataFrame, warehouse_orders: DataFrame, warehouse_products: DataFrame) -> DataFrame:
    """Each Temu order resolved to ERP SKUs and quantities (pruned), with `_pos`.

    Pruning reads the bridge three times, so its joins run once before it.
    """
    return prune_bridge(materialize(bridge_rows(order_info, warehouse_orders, warehouse_products)))


def bridge_order_attrs(bridge: DataFrame) -> DataFrame:
    """Per order: normalized first non-blank state in bridge order, earliest order date."""
    return bridge.groupBy("order_id").agg(
        C.normalize_state(first_non_blank("state", F.col("_pos"))).alias("state"),
        F.min("order_date").alias("order_date"))


def bridge_components(bridge: DataFrame) -> DataFrame:
    """Quantity per (order, ERP SKU) over bridge rows with a SKU; a null quantity counts 1."""
    return (bridge.filter(_has_sku()).groupBy("order_id", "erp_sku")
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(1.0))).alias("quantity")))


def fallback_components(lines: DataFrame, master_dim: DataFrame) -> DataFrame:
    """Components from the settlement lines: quantity per (file, order, SKU).

    The cleaned SKU becomes the ERP SKU only when the SKU master knows it exactly.
    """
    grouped = (lines.withColumn("clean_platform_sku", C.clean_sku("platform_sku"))
               .groupBy(*ORDER_KEYS, "platform_sku", "clean_platform_sku")
               .agg(F.sum("quantity").alias("quantity")))
    known = broadcast_if_small(master_dim).select(F.col("erp_sku").alias("_known")).distinct()
    j = grouped.join(known, grouped["clean_platform_sku"] == known["_known"], "left")
    return j.select(*ORDER_KEYS, "platform_sku", "clean_platform_sku",
                    F.when(F.col("_known").isNotNull(), F.col("clean_platform_sku")).otherwise(F.lit(""))
                    .alias("erp_sku"),
                    F.col("quantity").cast("double").alias("quantity"))


def choose_components(financials: DataFrame, bridge_comps: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per (file, order) of the settlement: bridge components if the order has any, else the fallback.

    Bridge components are labelled with the order's joined platform SKUs of that file.
    An order bridged but absent from a file gets nothing for that file.
    """
    bridged = (financials.select(*ORDER_KEYS, "platform_sku")
               .join(bridge_comps, "order_id", "inner")
               .select(*ORDER_KEYS, "platform_sku", "erp_sku", F.col("quantity").cast("double").alias("quantity"),
                       F.lit(True).alias("from_bridge")))
    bridged_orders = bridge_comps.select("order_id").distinct()
    fb = (fallback.join(bridged_orders, "order_id", "left_anti")
          .select(*ORDER_KEYS, "platform_sku", "erp_sku", "quantity", F.lit(False).alias("from_bridge")))
    return (bridged.unionByName(fb)
            .withColumn("clean_platform_sku", C.clean_sku("platform_sku"))
            .select(*ORDER_KEYS, "platform_sku", "clean_platform_sku", "erp_sku", "quantity", "from_bridge"))


def attach_order_attrs(financials: DataFrame, attrs: DataFrame) -> DataFrame:
    """Order money rows with the bridge's state and order date (empty and null when none)."""
    j = financials.join(attrs.select("order_id", F.col("state").alias("_a_state"),
                                     F.col("order_date").alias("_a_date")), "order_id", "left")
    return (j.withColumn("state", F.coalesce("_a_state", F.lit("")))
            .withColumn("order_date", F.col("_a_date"))
            .drop("_a_state", "_a_date"))


def attach_order_money(components: DataFrame, orders: DataFrame) -> DataFrame:
    """Each component with its order's money, state, date and status from the same file."""
    o = orders.select(*ORDER_KEYS,
                      F.col("gmv_product").alias("order_gmv_product"),
                      F.col("shipping_revenue").alias("order_shipping_revenue"),
                      F.col("gmv_incl_shipping_tax").alias("order_gmv_incl_shipping_tax"),
                      "state", "order_date", "settlement_status", "_first_row")
    return components.join(o, ORDER_KEYS, "inner")


MONEY = ("gmv_product", "shipping_revenue", "gmv_incl_shipping_tax")


def allocate_order_money(with_money: DataFrame) -> DataFrame:
    """Split each order's three amounts over its components by quantity share.

    share = quantity / Q when the order's total quantity Q > 0, else 1 / N over its N
    components. Each amount passes through zero_small; no remainder is redistributed.
    Totals come from a partially aggregated group-by joined back on the order key,
    so no window has to hold a whole order.
    """
    totals = with_money.groupBy(*ORDER_KEYS).agg(F.sum("quantity").alias("_q_total"),
                                                  F.count(F.lit(1)).alias("_n"))
    j = with_money.join(totals, ORDER_KEYS, "inner")
    share = F.when(F.col("_q_total") > 0, F.col("quantity") / F.col("_q_total")).otherwise(1.0 / F.col("_n"))
    for m in MONEY:
        j = j.withColumn(m, C.zero_small_double(F.col(f"order_{m}").cast("double") * share).cast(C.NUMBER))
    return j.drop("_q_total", "_n")


def temu_fact(settlement: DataFrame, order_info: DataFrame, warehouse_orders: DataFrame,
              warehouse_products: DataFrame, mapping_dim: DataFrame, master_dim: DataFrame,
              sales_factor: str = rules.TEMU_SALES_FACTOR, prefer_mapping: bool = False) -> DataFrame:
    """Allocated, mapped and enriched Temu product lines (decimal money, with `_pos`).

    The filled-down lines and the bridge are each read by several later steps, so each
    is materialized once; the order money is one aggregate over the materialized lines.
    """
    lines = materialize(temu_lines(settlement))
    financials = temu_order_financials(lines, sales_factor)
    bridge = materialize(order_sku_bridge(order_info, warehouse_orders, warehouse_products))
    components = choose_components(financials, bridge_components(bridge), fallback_components(lines, master_dim))
    orders = attach_order_attrs(financials, bridge_order_attrs(bridge))
    allocated = allocate_order_money(attach_order_money(components, orders))
    base = allocated.select(
        F.lit("temu").alias("feed"), "source_file", F.col("_first_row").alias("row_no"),
        F.lit("Temu").alias("platform"), "order_id", "order_date", "state", "platform_sku",
        "clean_platform_sku", F.col("erp_sku"), F.lit("").alias("master_sku"),
        F.col("quantity").cast(C.NUMBER).alias("quantity"), *MONEY,
        F.lit(0).cast(C.NUMBER).alias("platform_discount"), F.lit(0).cast(C.NUMBER).alias("seller_discount"),
        "settlement_status",
        F.struct(F.lit(PLATFORM_RANK["Temu"]).alias("p"), F.col("source_file").alias("f"),
                 F.col("_first_row").alias("r"), F.col("erp_sku").alias("s")).alias("_pos"))
    return attach_sku_master(map_sku(base, mapping_dim, prefer_mapping), master_dim)

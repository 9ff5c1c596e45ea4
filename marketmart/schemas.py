"""Declared schemas: the raw landed tables and the published mart tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _feed(*names: str) -> StructType:
    return StructType(_strings("source_file") + [StructField("row_no", LongType())] + _strings(*names))


def _dimension(*names: str) -> StructType:
    return StructType([StructField("row_no", LongType())] + _strings(*names))


RAW = {
    "amazon_settlement": _feed(
        "date_time", "settlement_id", "type", "order_id", "sku", "description", "quantity", "marketplace",
        "fulfillment", "order_city", "order_state", "order_postal", "tax_collection_model", "product_sales",
        "product_sales_tax", "shipping_credits", "shipping_credits_tax", "gift_wrap_credits", "giftwrap_credits_tax",
        "regulatory_fee", "tax_on_regulatory_fee", "promotional_rebates", "promotional_rebates_tax",
        "marketplace_withheld_tax", "selling_fees", "fba_fees", "other_transaction_fees", "other", "total",
        "transaction_status", "transaction_release_date"),
    "tiktok_orders": _feed(
        "order_id", "order_status", "sku_id", "seller_sku", "product_name", "variation", "quantity",
        "sku_unit_original_price", "sku_subtotal_before_discount", "platform_discount", "seller_discount",
        "sku_subtotal_after_discount", "shipping_fee_after_discount", "original_shipping_fee", "order_amount",
        "created_time", "paid_time", "fulfillment_type", "buyer_message", "country", "state", "city", "zipcode"),
    "temu_settlement": _feed(
        "po_number", "sku_code", "sku_id", "product_name", "quantity", "sales_proceeds", "sales_reversal",
        "shipping_proceeds", "shipping_reversal", "currency", "posting_time"),
    "temu_order_info": _feed("batch_order_ids", "order_id", "province", "city", "order_created_time", "ship_country"),
    "warehouse_orders": _feed("order_reference", "warehouse_order_id", "warehouse", "created_time"),
    "warehouse_products": _feed("warehouse_order_id", "erp_sku", "quantity", "product_name"),
    "export_rows": StructType(_strings("file_path", "sheet") + [
        StructField("sheet_no", LongType()), StructField("row_no", LongType()),
        StructField("cells", ArrayType(StringType()))]),
    "export_files": StructType([StructField("file_path", StringType()), StructField("content", BinaryType())]),
    "sku_master": _dimension("erp_sku", "master_sku", "product_family", "category", "flavor", "pack_size",
                             "unit_size", "case_pack", "status"),
    "sku_mapping": _dimension("platform", "platform_sku", "clean_platform_sku", "erp_sku", "master_sku", "notes"),
    "bundle_components": _dimension("platform", "platform_sku", "erp_sku", "bundle_sku", "bundle_name",
                                    "component_erp_sku", "component_qty"),
    "gmv_targets": _dimension("month", "channel", "target_usd"),
    "unit_economics": _dimension("master_sku", "profit_margin"),
}

FEED_TABLES = ("amazon_settlement", "tiktok_orders", "temu_settlement", "temu_order_info", "warehouse_orders",
               "warehouse_products")
DIMENSION_TABLES = ("sku_master", "sku_mapping", "bundle_components", "gmv_targets", "unit_economics")

_D = DoubleType()
_S = StringType()
_TS = TimestampNTZType()

PRODUCT_LINE = StructType([
    StructField("platform", _S), StructField("order_id", _S), StructField("order_date", _TS),
    StructField("state", _S), StructField("platform_sku", _S), StructField("clean_platform_sku", _S),
    StructField("erp_sku", _S), StructField("master_sku", _S), StructField("product_family", _S),
    StructField("category", _S), StructField("flavor", _S), StructField("pack_size", _S),
    StructField("quantity", _D), StructField("gmv_product", _D), StructField("shipping_revenue", _D),
    StructField("gmv_incl_shipping_tax", _D), StructField("platform_discount", _D),
    StructField("seller_discount", _D), StructField("settlement_status", _S), StructField("source_file", _S),
])
PRODUCT_LINE_COLUMNS = tuple(f.name for f in PRODUCT_LINE.fields)

FACT_PRODUCT = StructType(PRODUCT_LINE.fields + [StructField("month", _S)])
FACT_PRODUCT_COLUMNS = tuple(f.name for f in FACT_PRODUCT.fields)

FACT_ORDER = StructType([
    StructField("platform", _S), StructField("order_id", _S), StructField("order_date", _TS),
    StructField("state", _S), StructField("quantity", _D), StructField("gmv_product", _D),
    StructField("shipping_revenue", _D), StructField("gmv_incl_shipping_tax", _D), StructField("aov", _D),
    StructField("settlement_status", _S), StructField("source_file", _S), StructField("month", _S),
])
FACT_ORDER_COLUMNS = tuple(f.name for f in FACT_ORDER.fields)

PRODUCT_EXPANDED = StructType(FACT_PRODUCT.fields + [
    StructField("bundle_sku", _S), StructField("bundle_name", _S), StructField("component_erp_sku", _S),
    StructField("component_qty", _D), StructField("is_bundle", BooleanType()),
    StructField("analysis_erp_sku", _S), StructField("analysis_quantity", _D), StructField("unit_size", _S),
    StructField("case_pack", _S),
])
PRODUCT_EXPANDED_COLUMNS = tuple(f.name for f in PRODUCT_EXPANDED.fields)

SKU_MASTER = StructType([StructField(n, _S) for n in (
    "erp_sku", "master_sku", "product_family", "category", "flavor", "pack_size", "unit_size", "case_pack",
    "status")])
PLATFORM_SKU_MAPPING = StructType([StructField(n, _S) for n in (
    "platform", "platform_sku", "clean_platform_sku", "erp_sku", "master_sku", "notes")])
BUNDLE_MAPPING = StructType([StructField(n, _S) for n in (
    "platform", "platform_sku", "erp_sku", "bundle_sku", "bundle_name", "component_erp_sku", "component_qty")])
TARGET_TABLE = StructType([StructField("month", _S), StructField("platform", _S), StructField("target_gmv", _D)])
UNMATCHED_SKU = StructType([StructField(n, _S) for n in (
    "platform", "platform_sku", "clean_platform_sku", "source_file")] + [StructField("row_count", LongType())])
SOURCE_NOTES = StructType([StructField(n, _S) for n in ("area", "files", "rule")])
UNIT_ECONOMICS = StructType([StructField("master_sku", _S), StructField("profit_margin", _D)])

# The nine published mart tables, in write order.
MART_TABLES = {
    "fact_product": FACT_PRODUCT,
    "fact_order": FACT_ORDER,
    "product_expanded": PRODUCT_EXPANDED,
    "sku_master": SKU_MASTER,
    "platform_sku_mapping": PLATFORM_SKU_MAPPING,
    "bundle_mapping": BUNDLE_MAPPING,
    "target_table": TARGET_TABLE,
    "unmatched_sku": UNMATCHED_SKU,
    "source_notes": SOURCE_NOTES,
}

ROW_COUNTS = StructType([StructField("table_name", _S), StructField("row_count", LongType())])

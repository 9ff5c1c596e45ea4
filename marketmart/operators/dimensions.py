"""Clean the fixed-size product and target dimensions.

Dimensions are small next to the feeds; they are cleaned once per job and
joined to the feeds with `broadcast_if_small`, which checks their size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.operators.relational import fill_down, keep_first


def master_rows(sku_master: DataFrame) -> DataFrame:
    """SKU master rows with a non-blank standardized ERP SKU, in file order, before deduplication."""
    return (sku_master
            .withColumn("erp_sku", C.standardize_sku("erp_sku"))
            .filter(F.col("erp_sku") != ""))


def fill_down_hierarchy(sku_master: DataFrame) -> DataFrame:
    """Carry product family and category down continuation rows, each independently.

    Columns: row_no, erp_sku, product_family, category.
    """
    rows = master_rows(sku_master)
    rows = fill_down(rows, C.nullif_blank("product_family"), "_family", [], "row_no")
    rows = fill_down(rows, C.nullif_blank("category"), "_category", [], "row_no")
    return rows.select("row_no", "erp_sku",
                       F.coalesce("_family", F.lit("")).alias("product_family"),
                       F.coalesce("_category", F.lit("")).alias("category"))


def sku_master_dim(sku_master: DataFrame) -> DataFrame:
    """One row per ERP SKU: master SKU (defaulting to the ERP SKU), filled-down hierarchy, attributes.

    The first row in file order wins for an ERP SKU; a later repeat that differed only
    by `.0` or spaces is ignored.
    """
    rows = master_rows(sku_master)
    rows = fill_down(rows, C.nullif_blank("product_family"), "_family", [], "row_no")
    rows = fill_down(rows, C.nullif_blank("category"), "_category", [], "row_no")
    master = C.clean_text("master_sku")
    cleaned = rows.select(
        "row_no", "erp_sku",
        F.when(master == "", F.col("erp_sku")).otherwise(master).alias("master_sku"),
        F.coalesce("_family", F.lit("")).alias("product_family"),
        F.coalesce("_category", F.lit("")).alias("category"),
        *[C.clean_text(c).alias(c) for c in ("flavor", "pack_size", "unit_size", "case_pack", "status")])
    return keep_first(cleaned, ["erp_sku"], ["row_no"]).drop("row_no")


def keep_first_master(sku_master: DataFrame) -> DataFrame:
    """Per standardized ERP SKU: the first row_no and how many rows share the key."""
    return (master_rows(sku_master).groupBy("erp_sku")
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("repeats")))


def sku_mapping_dim(sku_mapping: DataFrame) -> DataFrame:
    """Lookup keyed by (platform, clean_platform_sku); the first row in file order wins."""
    clean_given = C.clean_sku("clean_platform_sku")
    rows = sku_mapping.select(
        "row_no",
        C.clean_text("platform").alias("platform"),
        F.when(clean_given != "", clean_given).otherwise(C.clean_sku("platform_sku")).alias("clean_platform_sku"),
        C.clean_text("erp_sku").alias("erp_sku"),
        C.clean_text("master_sku").alias("master_sku"))
    return keep_first(rows, ["platform", "clean_platform_sku"], ["row_no"]).drop("row_no")


def bundle_dim(bundle_components: DataFrame) -> DataFrame:
    """Bundle components keyed by the line's (platform, clean platform SKU, ERP SKU)."""
    return bundle_components.select(
        C.clean_text("platform").alias("_b_platform"),
        C.clean_sku("platform_sku").alias("_b_clean_platform_sku"),
        C.standardize_sku("erp_sku").alias("_b_erp_sku"),
        C.clean_text("bundle_sku").alias("bundle_sku"),
        C.clean_text("bundle_name").alias("bundle_name"),
        C.clean_text("component_erp_sku").alias("component_erp_sku"),
        C.parse_number("component_qty", 1).alias("component_qty"))


def conform(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Exactly `columns` as text: null read as empty text, absent columns empty, others dropped."""
    present = set(df.columns)
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in present
                       else F.lit("").alias(c) for c in columns])


def target_dim(gmv_targets: DataFrame, rate: float = 1.0) -> DataFrame:
    """Monthly targets: `yyyy-MM` month, canonical platform, amount (bad amount -> 0).

    Rows with a blank channel are dropped; repeats are kept and summed where used.
    `rate` converts the target currency to the mart's (1 for USD targets).
    """
    channel = C.clean_text("channel")
    amount = C.parse_number("target_usd", 0).cast("double")
    return (gmv_targets.filter(channel != "")
            .select(C.parse_month("month").alias("month"),
                    C.canonical_platform(C.title_words(channel)).alias("platform"),
                    (amount * F.lit(rate)).alias("target_gmv") if rate != 1.0 else amount.alias("target_gmv")))


def margin_dim(unit_economics: DataFrame) -> DataFrame:
    """First profit margin per master SKU (exact text key); unreadable margins are null."""
    rows = unit_economics.select("row_no", F.col("master_sku"),
                                 C.parse_number("profit_margin", None).cast("double").alias("profit_margin"))
    return keep_first(rows, ["master_sku"], ["row_no"]).drop("row_no")

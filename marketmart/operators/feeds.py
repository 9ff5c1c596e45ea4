"""Amazon and TikTok feeds: raw export rows to product lines of the mart schema.

Both feeds are one product line per export row, so their jobs are a filter
and a projection over the whole table followed by two dimension lookups.
Money and quantities stay decimals (`cleaning.NUMBER`) inside the mart build so
sums are exact; `to_product_lines` casts to the published double columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.operators.relational import broadcast_if_small
from marketmart.schemas import PRODUCT_LINE

PLATFORM_RANK = {"Amazon": 0, "TikTok": 1, "Temu": 2}

# Besides the published columns, every cleaned line carries feed, row_no and `_pos`,
# the line's position for first-wins rules.


def _zero() -> Column:
    return F.lit(0).cast(C.NUMBER)


def amazon_kept(amazon: DataFrame) -> Column:
    order_id = C.clean_text("order_id")
    return (order_id != "") & (F.lower(order_id) != "order id")


def tiktok_kept(tiktok: DataFrame) -> Column:
    order_id = F.lower(C.clean_text("order_id"))
    sku = F.lower(F.coalesce(F.col("seller_sku"), F.lit("")))
    return ((order_id != "") & ~order_id.contains("platform unique") & ~order_id.contains("order id")
            & ~sku.contains("seller sku input by the seller"))


def drop_non_data_rows(amazon: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Keys (feed, source_file, row_no) of the real data rows of both feeds."""
    a = amazon.filter(amazon_kept(amazon)).select(F.lit("amazon").alias("feed"), "source_file", "row_no")
    t = tiktok.filter(tiktok_kept(tiktok)).select(F.lit("tiktok").alias("feed"), "source_file", "row_no")
    return a.unionByName(t)


def _line(platform: str, feed: str, order_id: Column, order_date: Column, state: Column, sku: str,
          quantity: Column, gmv_product: Column, shipping: Column, platform_discount: Column,
          seller_discount: Column) -> list[Column]:
    platform_sku = C.clean_text(sku)
    clean = C.clean_sku(platform_sku)
    return [
        F.lit(feed).alias("feed"), F.col("source_file"), F.col("row_no"),
        F.lit(platform).alias("platform"), order_id.alias("order_id"), order_date.alias("order_date"),
        state.alias("state"), platform_sku.alias("platform_sku"), clean.alias("clean_platform_sku"),
        clean.alias("erp_sku"), F.lit("").alias("master_sku"),
        quantity.alias("quantity"), gmv_product.alias("gmv_product"), shipping.alias("shipping_revenue"),
        (gmv_product + shipping).alias("gmv_incl_shipping_tax"),
        platform_discount.alias("platform_discount"), seller_discount.alias("seller_discount"),
        F.lit("").alias("settlement_status"),
        F.struct(F.lit(PLATFORM_RANK[platform]).alias("p"), F.col("source_file").alias("f"),
                 F.col("row_no").alias("r"), F.lit("").alias("s")).alias("_pos"),
    ]


def amazon_columns() -> list[Column]:
    """An Amazon row on the line schema.

    Product GMV = product sales + promotional rebates (already negative); shipping =
    shipping credits; tax and fees are ignored; any transaction type counts.
    """
    gmv = C.parse_money("product_sales") + C.parse_money("promotional_rebates")
    return _line(
        "Amazon", "amazon", C.clean_text("order_id"), C.parse_timestamp("date_time"),
        C.normalize_state("order_state"), "sku", C.parse_number("quantity", 1),
        gmv.cast(C.NUMBER), C.parse_money("shipping_credits"), _zero(), _zero())


def amazon_base(amazon: DataFrame) -> DataFrame:
    """Amazon data rows projected onto the line schema, before SKU lookups."""
    return amazon.filter(amazon_kept(amazon)).select(*amazon_columns())


def tiktok_columns() -> list[Column]:
    """A TikTok row on the line schema.

    Product GMV = SKU subtotal after discount; shipping = shipping fee after discount;
    both discounts are carried, not subtracted.
    """
    return _line(
        "TikTok", "tiktok", C.clean_text("order_id"), C.parse_timestamp("created_time"),
        C.normalize_state("state"), "seller_sku", C.parse_number("quantity", 1),
        C.parse_money("sku_subtotal_after_discount"), C.parse_money("shipping_fee_after_discount"),
        C.parse_money("platform_discount"), C.parse_money("seller_discount"))


def tiktok_base(tiktok: DataFrame) -> DataFrame:
    """TikTok data rows projected onto the line schema, before SKU lookups."""
    return tiktok.filter(tiktok_kept(tiktok)).select(*tiktok_columns())


def map_sku(lines: DataFrame, mapping_dim: DataFrame, prefer_mapping: bool = False) -> DataFrame:
    """Look lines up in the platform SKU mapping by (platform, clean_platform_sku), exactly.

    ERP and master SKU are filled from the mapping only where the line's are blank,
    unless `prefer_mapping`, where a mapping value wins. Adds `mapped`. Row count is kept.
    The mapping's texts are cleaned before the join, once for each of its rows.
    """
    m = broadcast_if_small(mapping_dim).select(
        "platform", "clean_platform_sku", C.nullif_blank("erp_sku").alias("_m_erp"),
        C.nullif_blank("master_sku").alias("_m_master"), F.lit(True).alias("_m_hit"))
    joined = lines.join(m, ["platform", "clean_platform_sku"], "left")

    def fill(own: str, theirs: str) -> Column:
        own_v, their_v = C.nullif_blank(own), F.col(theirs)
        first, second = (their_v, own_v) if prefer_mapping else (own_v, their_v)
        return F.coalesce(first, second, F.lit(""))

    return (joined.withColumn("erp_sku", fill("erp_sku", "_m_erp"))
            .withColumn("master_sku", fill("master_sku", "_m_master"))
            .withColumn("mapped", F.coalesce("_m_hit", F.lit(False)))
            .drop("_m_erp", "_m_master", "_m_hit"))


def attach_sku_master(lines: DataFrame, master_dim: DataFrame) -> DataFrame:
    """Master SKU and product attributes from the SKU master by exact ERP SKU.

    lines: as `map_sku` gives them, with cleaned SKUs. master_sku = first non-empty of the
    line's, the master's, the ERP SKU; attributes are the master's, empty when the ERP SKU
    is unknown. Row count is kept.
    """
    attrs = ("product_family", "category", "flavor", "pack_size")
    m = broadcast_if_small(master_dim).select(
        "erp_sku", C.nullif_blank("master_sku").alias("_d_master"), *[F.col(a).alias(f"_d_{a}") for a in attrs])
    joined = lines.drop(*[a for a in attrs if a in lines.columns]).join(m, "erp_sku", "left")
    return (joined
            .withColumn("master_sku", F.coalesce(F.nullif("master_sku", F.lit("")), "_d_master", "erp_sku"))
            .select(*[c for c in joined.columns if not c.startswith("_d_") and c != "master_sku"],
                    "master_sku", *[F.coalesce(f"_d_{a}", F.lit("")).alias(a) for a in attrs]))


def to_product_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Published product-line columns and types (doubles), plus any `keep` columns."""
    return lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_LINE.fields],
                        *keep)


def amazon_lines(amazon: DataFrame, mapping_dim: DataFrame, master_dim: DataFrame,
                 prefer_mapping: bool = False) -> DataFrame:
    """Cleaned, mapped and enriched Amazon lines (decimal money, with feed/row_no/_pos)."""
    return attach_sku_master(map_sku(amazon_base(amazon), mapping_dim, prefer_mapping), master_dim)


def tiktok_lines(tiktok: DataFrame, mapping_dim: DataFrame, master_dim: DataFrame,
                 prefer_mapping: bool = False) -> DataFrame:
    """Cleaned, mapped and enriched TikTok lines (decimal money, with feed/row_no/_pos)."""
    return attach_sku_master(map_sku(tiktok_base(tiktok), mapping_dim, prefer_mapping), master_dim)

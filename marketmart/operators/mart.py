"""The sales mart: product-line fact, order fact, bundle expansion and SKU reports.

`MartInputs` cleans the dimensions and the three feeds of one set of landed
tables once, lazily; the functions below derive the published tables from its
internal lines, which keep decimal money and each line's `_pos` (platform,
file, position in the file) for first-wins rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart import rules
from marketmart.functions import cleaning as C
from marketmart.operators import dimensions as D
from marketmart.operators import feeds, temu
from marketmart.operators.relational import broadcast_if_small, first_non_blank, join_unique
from marketmart.schemas import (FACT_ORDER, FACT_PRODUCT, FACT_PRODUCT_COLUMNS, PRODUCT_EXPANDED,
                                PRODUCT_LINE_COLUMNS)
from marketmart.sources.tables import Landed


@dataclass
class MartOptions:
    """Rule switches; the defaults reproduce the established business rules."""

    prefer_mapping: bool = False          # let the platform SKU mapping override a line's own ERP SKU
    sales_factor: str = rules.TEMU_SALES_FACTOR
    bundle_money: str = "repeat"          # "repeat" the line's money on components, or "allocate" it
    target_rate: float = 1.0              # target currency -> mart currency


class MartInputs:
    """Cleaned dimensions and feed lines of one landing folder, built on first use.

    The cleaned dimensions are small and fixed in size, so they are cached once and
    reused by every lookup of the build.
    """

    def __init__(self, landed: Landed, options: MartOptions | None = None):
        self.landed = landed
        self.options = options or MartOptions()

    @cached_property
    def master_dim(self) -> DataFrame:
        return D.sku_master_dim(self.landed["sku_master"]).cache()

    @cached_property
    def mapping_dim(self) -> DataFrame:
        return D.sku_mapping_dim(self.landed["sku_mapping"]).cache()

    @cached_property
    def bundle_dim(self) -> DataFrame:
        return D.bundle_dim(self.landed["bundle_components"]).cache()

    @cached_property
    def target_dim(self) -> DataFrame:
        return D.target_dim(self.landed["gmv_targets"], self.options.target_rate).cache()

    @cached_property
    def amazon(self) -> DataFrame:
        return feeds.amazon_lines(self.landed["amazon_settlement"], self.mapping_dim, self.master_dim,
                                  self.options.prefer_mapping)

    @cached_property
    def tiktok(self) -> DataFrame:
        return feeds.tiktok_lines(self.landed["tiktok_orders"], self.mapping_dim, self.master_dim,
                                  self.options.prefer_mapping)

    @cached_property
    def temu(self) -> DataFrame:
        L = self.landed
        return temu.temu_fact(L["temu_settlement"], L["temu_order_info"], L["warehouse_orders"],
                              L["warehouse_products"], self.mapping_dim, self.master_dim,
                              self.options.sales_factor, self.options.prefer_mapping)

    @cached_property
    def lines(self) -> DataFrame:
        """All product lines (internal: decimal money, `_pos`, month)."""
        cols = [*PRODUCT_LINE_COLUMNS, "_pos"]
        union = (self.amazon.select(*cols).unionByName(self.tiktok.select(*cols))
                 .unionByName(self.temu.select(*cols)))
        return union.withColumn("month", C.month_key("order_date"))

    def fact_product(self) -> DataFrame:
        return publish(self.lines, FACT_PRODUCT)

    def fact_order(self) -> DataFrame:
        return fact_order(self.lines)

    def product_expanded(self) -> DataFrame:
        return product_expanded(self.fact_product(), self.bundle_dim, self.master_dim, self.options.bundle_money)


def publish(df: DataFrame, schema) -> DataFrame:
    """Exactly the columns of `schema`, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fact_order(lines: DataFrame) -> DataFrame:
    """One row per (platform, order_id) from product lines.

    Earliest date, first non-blank state in line order (needs `_pos`, else file order is
    unknown and the smallest state wins), summed quantity, money sums through
    zero_small, aov = total GMV, joined statuses and files, month of the date.
    """
    order = F.col("_pos") if "_pos" in lines.columns else F.struct("source_file")
    agg = lines.groupBy("platform", "order_id").agg(
        F.min("order_date").alias("order_date"),
        first_non_blank("state", order).alias("state"),
        F.sum("quantity").alias("quantity"),
        *[F.sum(m).alias(m) for m in temu.MONEY],
        join_unique("settlement_status", "/").alias("settlement_status"),
        join_unique("source_file", "; ").alias("source_file"))
    decimal_money = dict(lines.dtypes).get("gmv_product", "").startswith("decimal")
    zs = C.zero_small if decimal_money else C.zero_small_double
    for m in temu.MONEY:
        agg = agg.withColumn(m, zs(m))
    agg = agg.withColumn("aov", F.col("gmv_incl_shipping_tax")).withColumn("month", C.month_key("order_date"))
    return publish(agg, FACT_ORDER)


def product_expanded(fact: DataFrame, bundle_dim: DataFrame, master_dim: DataFrame,
                     bundle_money: str = "repeat") -> DataFrame:
    """Bundle lines expanded into components, attributes looked up again by analysis SKU.

    A line matches bundle rows on (platform, clean_platform_sku, erp_sku), all three.
    `bundle_money="repeat"` repeats the line's full money on every component;
    "allocate" splits it by component quantity share.
    """
    b = bundle_dim
    if bundle_money == "allocate":
        keys = ["_b_platform", "_b_clean_platform_sku", "_b_erp_sku"]
        b = b.join(b.groupBy(*keys).agg(F.sum("component_qty").alias("_b_total")), keys, "left")
    b = broadcast_if_small(b.withColumn("_b_hit", F.lit(True)))
    j = fact.join(b, (fact["platform"] == b["_b_platform"])
                  & (fact["clean_platform_sku"] == b["_b_clean_platform_sku"])
                  & (fact["erp_sku"] == b["_b_erp_sku"]), "left")
    hit = F.coalesce(F.col("_b_hit"), F.lit(False))
    j = (j.withColumn("is_bundle", hit)
         .withColumn("bundle_sku", F.coalesce("bundle_sku", F.lit("")))
         .withColumn("bundle_name", F.coalesce("bundle_name", F.lit("")))
         .withColumn("component_erp_sku", F.coalesce("component_erp_sku", F.lit("")))
         .withColumn("component_qty", F.coalesce(F.col("component_qty").cast("double"), F.lit(1.0)))
         .withColumn("analysis_erp_sku", F.when(hit, F.col("component_erp_sku")).otherwise(F.col("erp_sku")))
         .withColumn("analysis_quantity", F.col("quantity") * F.col("component_qty")))
    if bundle_money == "allocate":
        share = F.when(hit & (F.col("_b_total") > 0), F.col("component_qty") / F.col("_b_total").cast("double")) \
            .otherwise(F.lit(1.0))
        for m in temu.MONEY:
            j = j.withColumn(m, F.col(m) * share)
    attrs = ("master_sku", "product_family", "category", "flavor", "pack_size", "unit_size", "case_pack")
    m = broadcast_if_small(master_dim).select(F.col("erp_sku").alias("_x_erp"),
                                              *[F.col(a).alias(f"_x_{a}") for a in attrs])
    j = j.drop(*[a for a in attrs if a in fact.columns]).join(m, F.col("analysis_erp_sku") == m["_x_erp"], "left")
    for a in attrs:
        j = j.withColumn(a, F.col(f"_x_{a}"))
    return publish(j, PRODUCT_EXPANDED)


def unmatched_sku(fact: DataFrame) -> DataFrame:
    """Lines whose ERP SKU is blank after mapping, counted per platform, SKU and file.

    Sorted by platform, then count descending.
    """
    return (fact.filter(C.clean_text("erp_sku") == "")
            .groupBy("platform", "platform_sku", "clean_platform_sku", "source_file")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("platform").asc(), F.col("row_count").desc()))


def unknown_sku_report(fact: DataFrame, master_dim: DataFrame) -> DataFrame:
    """Lines whose ERP SKU is blank or unknown to the SKU master, per platform, SKU and file."""
    known = broadcast_if_small(master_dim).select(F.col("erp_sku").alias("_known")).distinct()
    j = fact.join(known, fact["erp_sku"] == known["_known"], "left")
    blank = C.clean_text("erp_sku") == ""
    bad = j.filter(blank | F.col("_known").isNull())
    return (bad.groupBy("platform", "platform_sku", "clean_platform_sku", "source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("gmv_incl_shipping_tax").cast("double").alias("gmv"),
                 F.count(F.when(blank, 1)).alias("_blank"))
            .withColumn("reason", F.when(F.col("_blank") == F.col("row_count"), "blank").otherwise("unknown"))
            .drop("_blank"))


def union_feeds_summary(fact: DataFrame) -> DataFrame:
    """Lines and total GMV each (platform, source_file) contributes to the union."""
    return (fact.groupBy("platform", "source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("gmv_incl_shipping_tax").cast("double").alias("gmv_incl_shipping_tax")))


def cross_file_duplicate_orders(fact: DataFrame) -> DataFrame:
    """Orders whose lines come from two or more source files."""
    files = F.array_sort(F.collect_set("source_file"))
    return (fact.groupBy("platform", "order_id")
            .agg(files.alias("_files"), F.sum("gmv_incl_shipping_tax").cast("double").alias("gmv"),
                 join_unique("settlement_status", "/").alias("statuses"))
            .withColumn("file_count", F.size("_files").cast("long"))
            .filter(F.col("file_count") >= 2)
            .select("platform", "order_id", "file_count", F.array_join("_files", "; ").alias("files"), "gmv",
                    "statuses"))


def money_conservation_check(financials: DataFrame, temu_lines_fact: DataFrame) -> DataFrame:
    """Per Temu (file, order): order total vs the sum allocated to its lines."""
    alloc = (temu_lines_fact.groupBy("source_file", "order_id")
             .agg(F.sum("gmv_incl_shipping_tax").cast("double").alias("allocated_total"),
                  F.count(F.lit(1)).alias("components")))
    j = financials.select("source_file", "order_id",
                          F.col("gmv_incl_shipping_tax").cast("double").alias("order_total")) \
        .join(alloc, ["source_file", "order_id"], "left")
    j = (j.withColumn("allocated_total", F.coalesce("allocated_total", F.lit(0.0)))
         .withColumn("components", F.coalesce("components", F.lit(0)).cast("long"))
         .withColumn("difference", F.col("allocated_total") - F.col("order_total")))
    return j.withColumn("ok", F.abs("difference") <= F.lit(0.01) * F.greatest(F.col("components"), F.lit(1))) \
        .select("source_file", "order_id", "order_total", "allocated_total", "components", "difference", "ok")


def source_lineage(amazon: DataFrame, tiktok: DataFrame, temu_settlement: DataFrame, spark,
                   config_location: str = "dimension tables", report_name: str = rules.UNMATCHED_REPORT_NAME
                   ) -> DataFrame:
    """Five areas with the files and the business rule behind each."""
    def files(df: DataFrame, area: str) -> DataFrame:
        return df.select(F.lit(area).alias("area"), C.file_name("source_file").alias("_name")) \
            .groupBy("area").agg(F.array_join(F.array_sort(F.collect_set("_name")), "; ").alias("files"))

    rules_df = spark.createDataFrame(list(rules.SOURCE_RULES), "area string, rule string")
    fixed = spark.createDataFrame([("Config", config_location), ("Unmatched SKU", report_name)],
                                  "area string, files string")
    found = files(amazon, "Amazon").unionByName(files(tiktok, "TikTok")).unionByName(files(temu_settlement, "Temu"))
    all_files = found.unionByName(fixed)
    return (rules_df.join(all_files, "area", "left")
            .select("area", F.coalesce("files", F.lit("")).alias("files"), "rule"))


def feed_issues(amazon: DataFrame, tiktok: DataFrame, temu_settlement: DataFrame) -> DataFrame:
    """Source rows with cells that the cleaning rules silently default, one row per source row and issue.

    fields and cells name the offending columns, sorted, and hold their raw texts; source_row is the
    whole row as JSON. Copies of a source row are reported once.
    """
    filled = {
        "bad_date": lambda c: C.parse_timestamp(c).isNull(),
        "bad_money": lambda c: C.money_or_null(c).isNull(),
        "bad_quantity": lambda c: C.parse_number(c, None).isNull(),
        "unknown_state": lambda c: C.normalize_state(c) == "",
    }

    def issues(df: DataFrame, feed: str, columns: dict[str, tuple[str, ...]]) -> DataFrame:
        def hits(issue: str):
            def bad(c: str):
                return C.clean_text(c) == "" if issue == "blank_sku" else (C.clean_text(c) != "") & filled[issue](c)
            cells = [F.when(bad(c), F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("cell")))
                     for c in sorted(columns[issue])]
            return F.struct(F.lit(issue).alias("issue"), F.array_compact(F.array(*cells)).alias("found"))

        flagged = F.filter(F.array(*[hits(i) for i in columns]), lambda x: F.size(x.found) > 0)
        return (df.select(F.lit(feed).alias("feed"), "source_file", "row_no", F.explode(flagged).alias("_hit"),
                          F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("source_row"))
                .select("feed", "source_file", "row_no", "_hit.issue", F.col("_hit.found.field").alias("fields"),
                        F.col("_hit.found.cell").alias("cells"), "source_row")
                .dropDuplicates(["feed", "source_file", "row_no", "issue"]))

    a = issues(amazon.filter(feeds.amazon_kept(amazon)), "amazon", {
        "bad_date": ("date_time",), "bad_money": ("product_sales", "promotional_rebates", "shipping_credits"),
        "bad_quantity": ("quantity",), "blank_sku": ("sku",), "unknown_state": ("order_state",)})
    t = issues(tiktok.filter(feeds.tiktok_kept(tiktok)), "tiktok", {
        "bad_date": ("created_time",), "bad_money": ("sku_subtotal_after_discount", "shipping_fee_after_discount",
                                                     "platform_discount", "seller_discount"),
        "bad_quantity": ("quantity",), "blank_sku": ("seller_sku",), "unknown_state": ("state",)})
    m = issues(temu.fill_down_order_id(temu_settlement), "temu", {
        "bad_money": ("sales_proceeds", "sales_reversal", "shipping_proceeds", "shipping_reversal"),
        "bad_quantity": ("quantity",), "blank_sku": ("sku_code",)})
    return a.unionByName(t).unionByName(m)


def write_quarantine(issue_rows: DataFrame, path: str) -> DataFrame:
    """Write the offending rows with their issue, partitioned by feed, and return the written copy."""
    issue_rows.write.mode("overwrite").partitionBy("feed").parquet(path)
    return issue_rows.sparkSession.read.schema(issue_rows.schema).parquet(path).select(issue_rows.columns)


def feed_validation_report(issue_rows: DataFrame) -> DataFrame:
    """Rows per (feed, source_file, issue), each source row counted once per issue."""
    return (issue_rows.dropDuplicates(["feed", "source_file", "row_no", "issue"])
            .groupBy("feed", "source_file", "issue").agg(F.count(F.lit(1)).alias("rows")))


__all__ = ["MartInputs", "MartOptions", "publish", "fact_order", "product_expanded", "unmatched_sku",
           "unknown_sku_report", "union_feeds_summary", "cross_file_duplicate_orders",
           "money_conservation_check", "source_lineage", "feed_issues", "feed_validation_report",
           "FACT_PRODUCT_COLUMNS"]

"""Named jobs over a folder of landed tables.

Every function here takes `(spark, folder)`, reads the landed Parquet tables
of that folder (see `sources.tables`) and returns a lazy DataFrame: the mart
tables, their intermediate steps and the reports, each computed over the
whole input. Report jobs use the default slice (all platforms, all dates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.operators import analysis
from marketmart.operators import dimensions as D
from marketmart.operators import feeds, forecast, reports as R, temu
from marketmart.operators import mart as M
from marketmart.operators.mart import MartInputs
from marketmart.operators import relational as Rel
from marketmart.plans import store
from marketmart.schemas import PRODUCT_LINE
from marketmart.session import compiled_methods, work_dir
from marketmart.sources.tables import Landed


def inputs(spark: SparkSession, folder: str) -> MartInputs:
    return MartInputs(Landed(spark, folder))


_BUILT: dict[tuple, str] = {}


def _signature(spark: SparkSession, folder: str) -> tuple:
    """Number and checksum of the names, sizes and times of the landed files, on any storage that Spark reads."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def mart(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The mart tables of a landed folder, built once per session and folder content, then read back.

    Reports read the written mart, as the dashboard does, instead of re-deriving the facts
    from the exports for every question. A folder whose files change gets a new build.
    """
    key = (spark.sparkContext.applicationId, folder, _signature(spark, folder))
    if key not in _BUILT:
        path = work_dir(spark, "mart")
        store.build_mart(spark, Landed(spark, folder), path, record=False)
        _BUILT[key] = path
    return store.load_mart(spark, Landed(spark, folder), _BUILT[key])


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Landed(spark, folder)[name]


# ---------------------------------------------------------------------------
# Column cleaning shown on whole tables

def clean_text(spark, folder):
    t = _raw(spark, folder, "tiktok_orders")
    return t.select("source_file", "row_no", C.clean_text("seller_sku").alias("value"))


def _without_minus_zero(value: Column) -> Column:
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def parse_money(spark, folder):
    a = _raw(spark, folder, "amazon_settlement")
    return a.select("source_file", "row_no", F.col("product_sales").alias("raw"),
                    _without_minus_zero(C.parse_money("product_sales", "double")).alias("value"))


def parse_number(spark, folder):
    a = _raw(spark, folder, "amazon_settlement")
    return a.select("source_file", "row_no", F.col("quantity").alias("raw"),
                    _without_minus_zero(C.parse_number("quantity", 1, "double")).alias("value"))


def parse_timestamp(spark, folder):
    L = Landed(spark, folder)
    parts = [("amazon", "amazon_settlement", "date_time"), ("tiktok", "tiktok_orders", "created_time"),
             ("order_info", "temu_order_info", "order_created_time")]
    out = None
    for feed, table, col in parts:
        df = L[table].select(F.lit(feed).alias("feed"), "source_file", "row_no", F.col(col).alias("raw"),
                             C.parse_timestamp(col).alias("value"))
        out = df if out is None else out.unionByName(df)
    return out


def month_key(spark, folder):
    a = _raw(spark, folder, "amazon_settlement")
    return a.select("source_file", "row_no", C.month_key(C.parse_timestamp("date_time")).alias("month"))


def clean_sku(spark, folder):
    a = _raw(spark, folder, "amazon_settlement")
    return a.select("source_file", "row_no", F.col("sku").alias("raw"), C.clean_sku("sku").alias("value"))


def standardize_sku(spark, folder):
    p = _raw(spark, folder, "warehouse_products")
    return p.select("source_file", "row_no", F.col("erp_sku").alias("raw"), C.standardize_sku("erp_sku").alias("value"))


def explode_batch_ids(spark, folder):
    oi = _raw(spark, folder, "temu_order_info")
    tokens = C.batch_tokens("batch_order_ids")
    cell = F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(None).cast("string")))
    return (oi.select("source_file", "row_no", F.posexplode(cell).alias("position", "token"))
            .withColumn("position", F.col("position").cast("long")))


def normalize_state(spark, folder):
    a = _raw(spark, folder, "amazon_settlement")
    return a.select("source_file", "row_no", F.col("order_state").alias("raw"),
                    C.normalize_state("order_state").alias("value"))


def zero_small(spark, folder):
    t = _raw(spark, folder, "temu_settlement")
    amount = F.when(C.clean_text("sales_reversal") != "", C.parse_money("sales_reversal")).cast("double")
    return t.select("source_file", "row_no", amount.alias("amount"), C.zero_small_double(amount).alias("value"))


def canonical_platform(spark, folder):
    m = _raw(spark, folder, "sku_mapping")
    return m.select("row_no", F.col("platform").alias("raw"), C.canonical_platform("platform").alias("value"))


def bucket_unmapped(spark, folder):
    m = _raw(spark, folder, "sku_master")
    return m.select("row_no", F.col("flavor").alias("raw"), C.bucket_unmapped("flavor").alias("value"))


def product_title(spark, folder):
    d = inputs(spark, folder).master_dim
    return d.select("erp_sku", C.product_title("flavor", "pack_size", "master_sku").alias("sku_title"))


# ---------------------------------------------------------------------------
# Dimensions

def sku_master_dim(spark, folder):
    return inputs(spark, folder).master_dim


def fill_down_hierarchy(spark, folder):
    return D.fill_down_hierarchy(_raw(spark, folder, "sku_master"))


def keep_first(spark, folder):
    return D.keep_first_master(_raw(spark, folder, "sku_master"))


def sku_mapping_dim(spark, folder):
    return inputs(spark, folder).mapping_dim


def target_dim(spark, folder):
    return inputs(spark, folder).target_dim


def conform_schema(spark, folder):
    return D.conform(_raw(spark, folder, "sku_mapping"),
                     ("platform", "platform_sku", "clean_platform_sku", "erp_sku", "master_sku", "notes"))


# ---------------------------------------------------------------------------
# Amazon and TikTok lines

def drop_non_data_rows(spark, folder):
    L = Landed(spark, folder)
    return feeds.drop_non_data_rows(L["amazon_settlement"], L["tiktok_orders"])


def _base_lines(m: MartInputs) -> DataFrame:
    return (feeds.amazon_base(m.landed["amazon_settlement"])
            .unionByName(feeds.tiktok_base(m.landed["tiktok_orders"])))


def map_sku(spark, folder):
    m = inputs(spark, folder)
    mapped = feeds.map_sku(_base_lines(m), m.mapping_dim)
    return mapped.select("feed", "source_file", "row_no", "clean_platform_sku", "erp_sku", "master_sku", "mapped")


def attach_sku_master(spark, folder):
    m = inputs(spark, folder)
    attached = feeds.attach_sku_master(feeds.map_sku(_base_lines(m), m.mapping_dim), m.master_dim)
    return attached.select("feed", "source_file", "row_no", "erp_sku", "master_sku", "product_family", "category",
                           "flavor", "pack_size")


def amazon_lines(spark, folder):
    return feeds.to_product_lines(inputs(spark, folder).amazon)


def tiktok_lines(spark, folder):
    return feeds.to_product_lines(inputs(spark, folder).tiktok)


# ---------------------------------------------------------------------------
# Temu

def _temu_raw(spark, folder):
    L = Landed(spark, folder)
    return L, L["temu_settlement"]


def fill_down_order_id(spark, folder):
    _, s = _temu_raw(spark, folder)
    return temu.fill_down_order_id(s).select("source_file", "row_no", "order_id")


def temu_lines(spark, folder):
    _, s = _temu_raw(spark, folder)
    lines = temu.temu_lines(s)
    return lines.select("source_file", "row_no", "order_id", "platform_sku",
                        *[F.col(c).cast("double").alias(c) for c in
                          ("quantity", "sales", "sales_reversal", "shipping", "shipping_reversal")],
                        "settlement_status")


def _financials_out(fin: DataFrame) -> DataFrame:
    return fin.select("source_file", "order_id", "platform_sku",
                      *[F.col(c).cast("double").alias(c) for c in ("quantity", *temu.MONEY)], "settlement_status")


def temu_order_financials(spark, folder):
    _, s = _temu_raw(spark, folder)
    return _financials_out(temu.temu_order_financials(temu.temu_lines(s)))


def bridge_inputs(spark, folder):
    L = Landed(spark, folder)
    return temu.bridge_inputs(L["temu_order_info"], L["warehouse_orders"], L["warehouse_products"])


def distinct_warehouse_rows(spark, folder):
    L = Landed(spark, folder)
    return temu.distinct_warehouse_rows(L["warehouse_orders"], L["warehouse_products"])


def _bridge(L: Landed) -> DataFrame:
    return Rel.materialize(temu.order_sku_bridge(L["temu_order_info"], L["warehouse_orders"], L["warehouse_products"]))


def order_sku_bridge(spark, folder):
    return _bridge(Landed(spark, folder)).select("order_id", "batch_id", "warehouse_order", "erp_sku", "quantity",
                                                 "state", "order_date")


def prune_bridge(spark, folder):
    L = Landed(spark, folder)
    return temu.prune_counts(temu.bridge_rows(L["temu_order_info"], L["warehouse_orders"], L["warehouse_products"]))


def bridge_order_attrs(spark, folder):
    return temu.bridge_order_attrs(_bridge(Landed(spark, folder)))


def bridge_components(spark, folder):
    return temu.bridge_components(_bridge(Landed(spark, folder)))


def fallback_components(spark, folder):
    m = inputs(spark, folder)
    return temu.fallback_components(temu.temu_lines(m.landed["temu_settlement"]), m.master_dim)


def _components(m: MartInputs):
    L = m.landed
    lines = Rel.materialize(temu.temu_lines(L["temu_settlement"]))
    fin = Rel.materialize(temu.temu_order_financials(lines))
    bridge = _bridge(L)
    comps = temu.choose_components(fin, temu.bridge_components(bridge), temu.fallback_components(lines, m.master_dim))
    return fin, bridge, comps


def choose_components(spark, folder):
    _, _, comps = _components(inputs(spark, folder))
    return comps


def attach_order_attrs(spark, folder):
    L = Landed(spark, folder)
    fin = Rel.materialize(temu.temu_order_financials(temu.temu_lines(L["temu_settlement"])))
    out = temu.attach_order_attrs(fin, temu.bridge_order_attrs(_bridge(L)))
    return out.select("source_file", "order_id", "platform_sku",
                      *[F.col(c).cast("double").alias(c) for c in ("quantity", *temu.MONEY)],
                      "settlement_status", "state", "order_date")


def _with_money(m: MartInputs) -> DataFrame:
    fin, bridge, comps = _components(m)
    return temu.attach_order_money(comps, temu.attach_order_attrs(fin, temu.bridge_order_attrs(bridge)))


def attach_order_money(spark, folder):
    out = _with_money(inputs(spark, folder))
    return out.select("source_file", "order_id", "platform_sku", "erp_sku", F.col("quantity").cast("double"),
                      *[F.col(f"order_{c}").cast("double").alias(f"order_{c}") for c in temu.MONEY],
                      "state", "order_date", "settlement_status")


def allocate_order_money(spark, folder):
    out = temu.allocate_order_money(_with_money(inputs(spark, folder)))
    return out.select("source_file", "order_id", "platform_sku", "erp_sku", F.col("quantity").cast("double"),
                      *[F.col(c).cast("double").alias(c) for c in temu.MONEY])


def temu_fact(spark, folder):
    return feeds.to_product_lines(inputs(spark, folder).temu)


def join_unique(spark, folder):
    _, s = _temu_raw(spark, folder)
    return (temu.temu_lines(s).groupBy("order_id")
            .agg(Rel.join_unique("settlement_status", "/").alias("statuses"),
                 Rel.join_unique("source_file", "; ").alias("files")))


def first_non_blank_state(spark, folder):
    oi = _raw(spark, folder, "temu_order_info")
    return (oi.groupBy(C.clean_text("order_id").alias("order_id"))
            .agg(Rel.first_non_blank("province", F.struct("source_file", "row_no")).alias("state")))


# ---------------------------------------------------------------------------
# Mart tables and checks

def fact_product(spark, folder):
    return mart(spark, folder)["fact_product"]


def fact_order(spark, folder):
    return mart(spark, folder)["fact_order"]


def product_expanded(spark, folder):
    return mart(spark, folder)["product_expanded"]


def union_feeds(spark, folder):
    return M.union_feeds_summary(mart(spark, folder)["fact_product"])


def unmatched_sku(spark, folder):
    return M.unmatched_sku(mart(spark, folder)["fact_product"])


def unknown_sku_report(spark, folder):
    t = mart(spark, folder)
    return M.unknown_sku_report(t["fact_product"], t["sku_master"])


def cross_file_duplicate_orders(spark, folder):
    return M.cross_file_duplicate_orders(mart(spark, folder)["fact_product"])


def money_conservation_check(spark, folder):
    m = inputs(spark, folder)
    fin = Rel.materialize(temu.temu_order_financials(temu.temu_lines(m.landed["temu_settlement"])))
    return M.money_conservation_check(fin, publish_lines(m.temu))


def publish_lines(lines: DataFrame) -> DataFrame:
    return M.publish(lines, PRODUCT_LINE)


def _quarantined(spark, folder):
    """The offending rows of all feeds, written to a quarantine in a fresh work folder."""
    L = Landed(spark, folder)
    issues = M.feed_issues(L["amazon_settlement"], L["tiktok_orders"], L["temu_settlement"])
    return M.write_quarantine(issues, work_dir(spark, "quarantine"))


def feed_validation_report(spark, folder):
    """Issue counts per feed and file."""
    return M.feed_validation_report(_quarantined(spark, folder))


def quarantine_rows(spark, folder):
    """The source rows behind the validation report, with the raw cells to repair."""
    return _quarantined(spark, folder).drop("source_row")


def amazon_net_proceeds(spark, folder):
    m = inputs(spark, folder)
    return analysis.amazon_net_proceeds(m.landed["amazon_settlement"], m.mapping_dim, m.master_dim)


def temu_open_orders(spark, folder):
    L = Landed(spark, folder)
    return analysis.temu_open_orders(L["temu_settlement"], L["temu_order_info"])


def bought_together(spark, folder):
    return analysis.bought_together(fact_product(spark, folder))


def refund_matches(spark, folder):
    return analysis.refund_matches(_raw(spark, folder, "amazon_settlement"))


def gmv_alerts(spark, folder):
    return analysis.gmv_alerts(_fo(spark, folder))


def demand_forecast(spark, folder):
    return forecast.demand_forecast(mart(spark, folder)["product_expanded"])


def gmv_without_double_counting(spark, folder):
    L, lines = Landed(spark, folder), mart(spark, folder)["fact_product"]
    with compiled_methods(spark):
        return Rel.materialize(analysis.gmv_without_double_counting(lines, L["amazon_settlement"], L["tiktok_orders"], L["temu_settlement"]))


def gmv_cube(spark, folder):
    """The cube over stored cells, whose order sketches combine over any choice of months."""
    path = f"{work_dir(spark, 'gmv')}/cells"
    analysis.gmv_cells(mart(spark, folder)["fact_product"]).write.parquet(path)
    return analysis.gmv_cube(spark.read.parquet(path))


def suggest_erp_sku(spark, folder):
    m, L = inputs(spark, folder), Landed(spark, folder)
    unknown = (M.unknown_sku_report(mart(spark, folder)["fact_product"], m.master_dim)
               .filter("clean_platform_sku <> ''").select("platform", "clean_platform_sku").distinct())
    amazon, tiktok = L["amazon_settlement"], L["tiktok_orders"]

    def names(rows, platform, sku, name):
        return rows.select(F.lit(platform).alias("platform"), C.clean_sku(C.clean_text(sku)).alias("clean_platform_sku"), F.col(name).alias("name"))

    sku_names = (names(amazon.filter(feeds.amazon_kept(amazon)), "Amazon", "sku", "description")
                 .unionByName(names(tiktok.filter(feeds.tiktok_kept(tiktok)), "TikTok", "seller_sku", "product_name"))
                 .unionByName(names(L["temu_settlement"], "Temu", "sku_code", "product_name")))
    products = L["warehouse_products"].select(C.standardize_sku("erp_sku").alias("erp_sku"), F.col("product_name").alias("name"))
    return analysis.suggest_erp_sku(unknown, sku_names, m.master_dim.select("erp_sku"), products, m.mapping_dim)


def source_lineage(spark, folder):
    L = Landed(spark, folder)
    return M.source_lineage(L["amazon_settlement"], L["tiktok_orders"], L["temu_settlement"], spark,
                               config_location=folder)


# ---------------------------------------------------------------------------
# Reports (default slice: all platforms and dates), answered from the built mart

def _fo(spark, folder):
    return mart(spark, folder)["fact_order"]


def _pe(spark, folder):
    return mart(spark, folder)["product_expanded"]


def slice_facts(spark, folder):
    fo = _fo(spark, folder)
    return R.slice_facts(fo, ["Amazon", "TikTok"], "2026-01-01", "2026-06-30").select("platform", "order_id",
                                                                                      "order_date")


def active_month(spark, folder):
    return R.active_month(_fo(spark, folder))


def business_overview(spark, folder):
    t = mart(spark, folder)
    return R.business_overview(t["fact_order"], t["target_table"])


def platform_mix(spark, folder):
    return R.platform_mix(_fo(spark, folder))


def platform_summary(spark, folder):
    t = mart(spark, folder)
    return R.platform_summary(t["fact_order"], t["target_table"])


def platform_pillars(spark, folder):
    t = mart(spark, folder)
    return R.platform_pillars(R.platform_summary(t["fact_order"], t["target_table"]), spark)


def join_targets(spark, folder):
    t = mart(spark, folder)
    fo = t["fact_order"]
    return R.join_targets(fo.select("platform").distinct(), t["target_table"], R.active_month(fo))


def target_progress(spark, folder):
    t = mart(spark, folder)
    return R.target_progress(R.platform_summary(t["fact_order"], t["target_table"]))


def monthly_platform_achievement(spark, folder):
    t = mart(spark, folder)
    return R.monthly_platform_achievement(t["fact_order"], t["target_table"])


def geo_filter(spark, folder):
    return R.geo_filter(_fo(spark, folder)).select("platform", "order_id", "state")


def state_summary(spark, folder):
    return R.state_summary(R.geo_filter(_fo(spark, folder)))


def filter_domain(spark, folder):
    return R.filter_domain(_fo(spark, folder))


def dimension_mix(spark, folder):
    return R.dimension_mix(_pe(spark, folder))


def dimension_mix_by_platform(spark, folder):
    return R.dimension_mix_by_platform(_pe(spark, folder))


def sku_leaderboard(spark, folder):
    return R.sku_leaderboard(_pe(spark, folder))


def state_top_skus(spark, folder):
    return R.state_top_skus(_pe(spark, folder))


def state_top_flavors(spark, folder):
    return R.state_top_flavors(_pe(spark, folder))


def bundle_summary(spark, folder):
    t = mart(spark, folder)
    return R.bundle_summary(t["fact_product"], Landed(spark, folder)["bundle_components"])


def top_bundles(spark, folder):
    t = mart(spark, folder)
    return R.top_bundles(R.bundle_summary(t["fact_product"], Landed(spark, folder)["bundle_components"]))


def join_margins(spark, folder):
    groups = _pe(spark, folder).select("master_sku").distinct()
    return R.join_margins(groups, D.margin_dim(Landed(spark, folder)["unit_economics"])) \
        .select("master_sku", "profit_margin")


def product_quadrant(spark, folder):
    return R.product_quadrant(_pe(spark, folder), D.margin_dim(Landed(spark, folder)["unit_economics"]))


def approx_distinct_orders(spark, folder):
    return R.approx_distinct_orders(mart(spark, folder)["fact_product"])


def approx_aov_quantiles(spark, folder):
    return R.approx_aov_quantiles(_fo(spark, folder))

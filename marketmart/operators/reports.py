"""Management reports over the published mart facts.

Each report is a `DataFrame -> DataFrame` function over `fact_order`,
`fact_product` or `product_expanded` (usually after `slice_facts`). Sums are
taken over decimals so totals do not depend on partitioning, then returned as
doubles. Top-k reports rank aggregated groups, never raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart import rules
from marketmart.functions import cleaning as C
from marketmart.operators.relational import broadcast_if_small, top_n


def exact_sum(c: str | Column) -> Column:
    """Sum of a double money or quantity column, computed exactly in decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(C.NUMBER)).cast("double")


def distinct_orders(c: str = "order_id") -> Column:
    return F.count_distinct(F.col(c)).cast("long")


# ---------------------------------------------------------------------------
# Slicing

def slice_facts(df: DataFrame, platforms: Sequence[str] | None = None, start_day: str | None = None,
                end_day: str | None = None) -> DataFrame:
    """Keep rows of the listed platforms (empty or None: all) within an inclusive day range.

    Undated rows always pass. The range is `start_day 00:00 <= order_date < end_day + 1 day`.
    """
    out = df
    if platforms:
        out = out.filter(F.col("platform").isin(*platforms))
    cond = F.lit(True)
    if start_day:
        cond = cond & (F.col("order_date") >= F.lit(start_day).cast("date").cast("timestamp_ntz"))
    if end_day:
        cond = cond & (F.col("order_date") < F.date_add(F.lit(end_day).cast("date"), 1).cast("timestamp_ntz"))
    if start_day or end_day:
        out = out.filter(F.col("order_date").isNull() | cond)
    return out


def active_month(fact_order: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row: `yyyy-MM` of the latest order date; `as_of` (default today) when nothing is dated."""
    fallback = F.date_format(F.lit(as_of).cast("date"), "yyyy-MM") if as_of else F.date_format(
        F.current_date(), "yyyy-MM")
    return fact_order.agg(F.coalesce(C.month_key(F.max("order_date")), fallback).alias("active_month"))


def _month_targets(target_dim: DataFrame, month: DataFrame) -> DataFrame:
    """Target rows of the one month in the one-row frame `month` (column active_month)."""
    return target_dim.join(F.broadcast(month), target_dim["month"] == month["active_month"], "inner") \
        .drop("active_month")


# ---------------------------------------------------------------------------
# Overview page

def business_overview(fact_order: DataFrame, target_dim: DataFrame, as_of: str | None = None) -> DataFrame:
    """Total GMV, distinct orders, the active month's total target (all platforms) and achievement.

    The whole slice's GMV is divided by one month's target; an order id used on two
    platforms counts once.
    """
    head = fact_order.agg(exact_sum("gmv_incl_shipping_tax").alias("total_gmv"),
                          distinct_orders().alias("orders"), F.max("order_date").alias("_last"))
    fallback = F.date_format(F.lit(as_of).cast("date"), "yyyy-MM") if as_of else F.date_format(
        F.current_date(), "yyyy-MM")
    head = head.withColumn("active_month", F.coalesce(C.month_key("_last"), fallback)).drop("_last")
    totals = target_dim.groupBy("month").agg(exact_sum("target_gmv").alias("target_gmv"))
    j = head.join(broadcast_if_small(totals), head["active_month"] == totals["month"], "left")
    return j.select("active_month", F.coalesce("total_gmv", F.lit(0.0)).alias("total_gmv"), "orders",
                    F.coalesce("target_gmv", F.lit(0.0)).alias("target_gmv"),
                    C.ratio(F.coalesce("total_gmv", F.lit(0.0)), F.coalesce("target_gmv", F.lit(0.0)))
                    .alias("achievement"))


def platform_mix(fact_order: DataFrame) -> DataFrame:
    """Total GMV per platform and its share of the whole (null when the whole is 0)."""
    per = fact_order.groupBy("platform").agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"))
    whole = F.sum("gmv").over(Window.partitionBy(F.lit(0)))
    return per.withColumn("share", C.ratio("gmv", whole))


def _position(platform: Column) -> Column:
    return F.coalesce(F.array_position(F.array(*[F.lit(p) for p in rules.PLATFORMS]), platform),
                      F.lit(len(rules.PLATFORMS) + 1))


def join_targets(platforms: DataFrame, target_dim: DataFrame, month: DataFrame) -> DataFrame:
    """Each platform's summed target for the month in the one-row frame `month`; 0 when none."""
    t = (_month_targets(target_dim, month).groupBy("platform")
         .agg(exact_sum("target_gmv").alias("target_gmv")))
    return (platforms.select("platform").join(broadcast_if_small(t), "platform", "left")
            .select("platform", F.coalesce("target_gmv", F.lit(0.0)).alias("target_gmv")))


def platform_summary(fact_order: DataFrame, target_dim: DataFrame, month: DataFrame | None = None) -> DataFrame:
    """Per platform: GMV, distinct orders, AOV, the month's target and achievement, with a position.

    `month` is a one-row frame with column active_month (default: the active month).
    Positions: Amazon 1, TikTok 2, Temu 3, other platforms after them by name.
    """
    month = month if month is not None else active_month(fact_order)
    per = fact_order.groupBy("platform").agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"),
                                             distinct_orders().alias("orders"))
    per = per.join(join_targets(per, target_dim, month), "platform", "left")
    known = _position(F.col("platform"))
    other = known > len(rules.PLATFORMS)
    w = Window.partitionBy(other).orderBy("platform")
    position = F.when(other, F.row_number().over(w) + len(rules.PLATFORMS)).otherwise(known)
    return per.select(position.cast("long").alias("position"), "platform", "gmv", "orders",
                      C.ratio("gmv", "orders").alias("aov"), "target_gmv",
                      C.ratio("gmv", "target_gmv").alias("achievement"))


def platform_pillars(summary: DataFrame, spark: SparkSession) -> DataFrame:
    """Exactly Amazon, TikTok, Temu (positions 1-3), zero-filled when absent from the summary."""
    cards = spark.createDataFrame([(i + 1, p) for i, p in enumerate(rules.PLATFORMS)],
                                  "position long, platform string")
    s = summary.select("platform", F.col("gmv").alias("_g"), F.col("orders").alias("_o"), F.col("aov").alias("_a"),
                       F.col("target_gmv").alias("_t"), F.col("achievement").alias("_r"), F.lit(True).alias("_hit"))
    j = cards.join(s, "platform", "left")
    present = F.col("_hit").isNotNull()
    return j.select("position", "platform",
                    F.when(present, F.col("_g")).otherwise(0.0).alias("gmv"),
                    F.when(present, F.col("_o")).otherwise(0).cast("long").alias("orders"),
                    F.when(present, F.coalesce("_a", F.lit(0.0))).otherwise(0.0).alias("aov"),
                    F.when(present, F.col("_t")).otherwise(0.0).alias("target_gmv"),
                    F.when(present, F.col("_r")).alias("achievement")).orderBy("position")


def target_progress(summary: DataFrame) -> DataFrame:
    """Achievement (null on a zero or null target) and progress clamped to [0, 1]."""
    ach = C.ratio("gmv", "target_gmv")
    return summary.select("platform", ach.alias("achievement"), C.progress(ach).alias("progress"))


def monthly_platform_achievement(fact_order: DataFrame, target_dim: DataFrame) -> DataFrame:
    """Achievement for every (month, platform) with dated orders or a target."""
    sales = (fact_order.filter(F.col("month").isNotNull()).groupBy("month", "platform")
             .agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"), distinct_orders().alias("orders")))
    targets = (target_dim.filter(F.col("month").isNotNull()).groupBy("month", "platform")
               .agg(exact_sum("target_gmv").alias("target_gmv")))
    j = sales.join(targets, ["month", "platform"], "full_outer")
    gmv = F.coalesce("gmv", F.lit(0.0))
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    tgt = F.coalesce("target_gmv", F.lit(0.0))
    return j.select("month", "platform", gmv.alias("gmv"), orders.alias("orders"), C.ratio(gmv, orders).alias("aov"),
                    tgt.alias("target_gmv"), C.ratio(gmv, tgt).alias("achievement"))


# ---------------------------------------------------------------------------
# Geography page

def geo_filter(fact: DataFrame, platform: str | None = None,
               excluded_pairs: Sequence[tuple[str, str]] = rules.GEO_EXCLUDED_PAIRS) -> DataFrame:
    """Rows with a known state, of one platform if given, outside the excluded (platform, state) pairs."""
    cond = F.coalesce(F.col("state"), F.lit("")) != ""
    if platform:
        cond = cond & (F.col("platform") == platform)
    for p, s in excluded_pairs:
        cond = cond & ~((F.col("platform") == p) & (F.col("state") == s))
    return fact.filter(cond)


def state_summary(geo_orders: DataFrame) -> DataFrame:
    """Per state: GMV, distinct orders and AOV."""
    return (geo_orders.groupBy("state")
            .agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"), distinct_orders().alias("orders"))
            .withColumn("aov", C.ratio("gmv", "orders")))


def filter_domain(fact_order: DataFrame) -> DataFrame:
    """Filter choices: known platforms present (in display order), first/last date, eligible states."""
    geo_states = F.collect_set(F.when(
        (F.coalesce(F.col("state"), F.lit("")) != "")
        & ~F.concat_ws("|", "platform", "state").isin(*[f"{p}|{s}" for p, s in rules.GEO_EXCLUDED_PAIRS]),
        F.col("state")))
    agg = fact_order.agg(F.collect_set("platform").alias("_present"), F.min("order_date").alias("first_date"),
                         F.max("order_date").alias("last_date"), F.array_sort(geo_states).alias("states"))
    known = F.array(*[F.lit(p) for p in rules.PLATFORMS])
    return agg.select(F.filter(known, lambda p: F.array_contains(F.col("_present"), p)).alias("platforms"),
                      "first_date", "last_date", "states")


def _state_rows(expanded: DataFrame) -> DataFrame:
    return geo_filter(expanded)


def state_top_skus(expanded: DataFrame, n: int = 3) -> DataFrame:
    """Top `n` master SKUs per state by product GMV, with analysis quantity."""
    g = (_state_rows(expanded).groupBy("state", "master_sku")
         .agg(exact_sum("gmv_product").alias("gmv_product"), exact_sum("analysis_quantity").alias("quantity")))
    return top_n(g, ["state"], [F.col("gmv_product").desc(), F.col("master_sku").asc_nulls_last()], n) \
        .select("state", "rank", "master_sku", "gmv_product", "quantity")


def state_top_flavors(expanded: DataFrame, n: int = 3) -> DataFrame:
    """Top `n` raw flavors per state by product GMV (empty flavor is a flavor of its own)."""
    g = (_state_rows(expanded).withColumn("flavor", F.coalesce("flavor", F.lit("")))
         .groupBy("state", "flavor")
         .agg(exact_sum("gmv_product").alias("gmv_product"), exact_sum("analysis_quantity").alias("quantity")))
    return top_n(g, ["state"], [F.col("gmv_product").desc(), F.col("flavor").asc()], n) \
        .select("state", "rank", "flavor", "gmv_product", "quantity")


# ---------------------------------------------------------------------------
# Product page

def with_titles(expanded: DataFrame) -> DataFrame:
    return expanded.withColumn("sku_title", C.product_title("flavor", "pack_size", "master_sku"))


def _dimension_long(expanded: DataFrame, dims: Sequence[str], keys: Sequence[str]) -> DataFrame:
    rows = with_titles(expanded)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dims])).alias("_d")
    return (rows.select(*keys, "gmv_incl_shipping_tax", pairs)
            .select(*keys, "gmv_incl_shipping_tax", "_d.dimension", C.bucket_unmapped("_d.value").alias("label")))


def dimension_mix(expanded: DataFrame, top: dict[str, int] | None = None,
                  partition_cols: Sequence[str] = ()) -> DataFrame:
    """Top labels per dimension by total GMV, with shares of the rows kept.

    Labels are `bucket_unmapped` of the value; ties rank by label. `top` maps each
    dimension (sku_title, flavor, pack_size) to how many labels it keeps.
    """
    top = top or {"sku_title": 10, "flavor": 8}
    keys = list(partition_cols)
    long = _dimension_long(expanded, list(top), keys)
    g = long.groupBy(*keys, "dimension", "label").agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"))
    limit = F.create_map(*[x for d, n in top.items() for x in (F.lit(d), F.lit(n))])
    w = Window.partitionBy(*keys, "dimension").orderBy(F.col("gmv").desc(), F.col("label").asc())
    # the literal limit lets Spark keep only the top rows of each task before the shuffle
    ranked = (g.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= max(top.values()))
              .filter(F.col("place") <= F.element_at(limit, F.col("dimension")))
              .withColumn("rank", F.col("place").cast("long")))
    kept_total = F.sum("gmv").over(Window.partitionBy(*keys, "dimension"))
    return ranked.select(*keys, "dimension", "rank", "label", "gmv", C.ratio("gmv", kept_total).alias("share"))


def dimension_mix_by_platform(expanded: DataFrame, top: dict[str, int] | None = None) -> DataFrame:
    """dimension_mix per platform (sku_title 8, flavor 8, pack_size 10 labels by default)."""
    top = top or {"sku_title": 8, "flavor": 8, "pack_size": 10}
    return dimension_mix(expanded.filter(F.col("platform").isin(*rules.PLATFORMS)), top, ["platform"])


def sku_leaderboard(expanded: DataFrame, n: int = 3) -> DataFrame:
    """Top `n` products per platform by total GMV, grouped on (master SKU, title, flavor, pack size)."""
    g = (with_titles(expanded).groupBy("platform", "master_sku", "sku_title", "flavor", "pack_size")
         .agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"), exact_sum("gmv_product").alias("gmv_product"),
              exact_sum("analysis_quantity").alias("quantity")))
    order = [F.col("gmv").desc(), F.col("master_sku").asc_nulls_last(), F.col("sku_title").asc_nulls_last(),
             F.col("flavor").asc_nulls_last(), F.col("pack_size").asc_nulls_last()]
    return top_n(g, ["platform"], order, n).select("platform", "rank", "master_sku", "sku_title", "flavor",
                                                   "pack_size", "gmv", "gmv_product", "quantity")


# ---------------------------------------------------------------------------
# Bundle page and product quadrants

def bundle_summary(fact_product: DataFrame, bundle_components: DataFrame) -> DataFrame:
    """Per (platform, platform SKU): GMV, distinct orders, quantity and AOV; empty without a bundle table.

    Every platform SKU counts; the bundle name is the platform SKU since lines carry none.
    """
    if not bundle_components.select(F.lit(1)).take(1):
        fact_product = fact_product.limit(0)
    g = (fact_product.withColumn("platform_sku", F.coalesce("platform_sku", F.lit("")))
         .groupBy("platform", "platform_sku")
         .agg(exact_sum("gmv_incl_shipping_tax").alias("gmv"), distinct_orders().alias("orders"),
              exact_sum("quantity").alias("quantity")))
    return g.select("platform", "platform_sku", F.col("platform_sku").alias("bundle_name"), "gmv", "orders",
                    "quantity", C.ratio("gmv", "orders").alias("aov"))


def top_bundles(summary: DataFrame, n: int = 20) -> DataFrame:
    """The `n` largest bundle-summary rows by GMV across platforms.

    A distributed top-k (each task keeps its best `n`) picks the rows; only those are numbered.
    """
    order = [F.col("gmv").desc(), F.col("platform").asc(), F.col("platform_sku").asc()]
    kept = summary.orderBy(*order).limit(n)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("long"))
    return ranked.select("rank", "platform", "platform_sku", "bundle_name", "gmv", "orders", "quantity", "aov")


def join_margins(groups: DataFrame, margin_dim: DataFrame) -> DataFrame:
    """Each master SKU group with its first recorded profit margin (null when none)."""
    m = broadcast_if_small(margin_dim.select(F.col("master_sku").alias("_m_sku"), "profit_margin"))
    j = groups.join(m, groups["master_sku"] == m["_m_sku"], "left")
    return j.drop("_m_sku")


def _high_low(value: Column, mean: Column) -> Column:
    return F.when(value >= mean, F.lit("high")).otherwise(F.lit("low"))


def product_quadrant(expanded: DataFrame, margin_dim: DataFrame) -> DataFrame:
    """Each master SKU in a quadrant of product GMV against margin (or quantity when no margin is known).

    Both axes split at the unweighted mean over SKU groups; equal to the mean is high.
    """
    g = expanded.groupBy("master_sku").agg(exact_sum("gmv_product").alias("gmv_product"),
                                           exact_sum("analysis_quantity").alias("quantity"),
                                           distinct_orders().alias("orders"))
    g = join_margins(g, margin_dim)
    stats = g.agg(F.max(F.col("profit_margin").isNotNull().cast("int")).alias("_has_margin"),
                  F.avg("gmv_product").alias("x_mean"), F.avg("profit_margin").alias("_m_mean"),
                  F.avg("quantity").alias("_q_mean"))
    j = g.withColumn("_k", F.lit(0)).join(F.broadcast(stats.withColumn("_k", F.lit(0))), "_k", "left")
    use_margin = F.coalesce(F.col("_has_margin"), F.lit(0)) == 1
    y = F.when(use_margin, F.col("profit_margin")).otherwise(F.col("quantity"))
    y_mean = F.when(use_margin, F.col("_m_mean")).otherwise(F.col("_q_mean"))
    quadrant = F.when(y.isNotNull(), F.concat_ws("_", _high_low(F.col("gmv_product"), F.col("x_mean")),
                                                 _high_low(y, y_mean)))
    return j.select("master_sku", "gmv_product", "quantity", "orders", "profit_margin",
                    F.when(use_margin, F.lit("profit_margin")).otherwise(F.lit("quantity")).alias("y_axis"),
                    "x_mean", y_mean.alias("y_mean"), quadrant.alias("quadrant"))


# ---------------------------------------------------------------------------
# Approximate aggregates for large marts

def approx_distinct_orders(fact_product: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct order counts per (platform, month), with exact GMV."""
    return (fact_product.groupBy("platform", "month")
            .agg(F.approx_count_distinct("order_id", rsd).cast("long").alias("orders_approx"),
                 exact_sum("gmv_incl_shipping_tax").alias("gmv")))


def approx_aov_quantiles(fact_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate p50/p90/p99 of order value per platform."""
    q = F.percentile_approx("aov", [0.5, 0.9, 0.99], accuracy)
    return (fact_order.groupBy("platform").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("platform", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

"""Questions across orders: what Amazon sales leave after fees, which Temu orders are still due, what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.operators import feeds, temu
from marketmart.operators.relational import materialize


def amazon_net_proceeds(amazon: DataFrame, mapping_dim: DataFrame, master_dim: DataFrame) -> DataFrame:
    """GMV, refunds, fees and net proceeds per month and master SKU, adding up to the settlement totals.

    Payouts of the balance (type `Transfer`) are left out. Rows without an order, such as storage fees,
    count under an empty master SKU. Sums are exact; margin is null without GMV.
    """
    kind = F.lower(C.clean_text("type"))
    kept = feeds.amazon_kept(amazon)
    sku = C.clean_sku(C.clean_text("sku"))

    def money(*cols: str):
        return sum((C.parse_money(c) for c in cols[1:]), C.parse_money(cols[0]))

    rows = amazon.filter(kind != "transfer").select(
        C.month_key(C.parse_timestamp("date_time")).alias("month"), kept.alias("has_order"),
        F.lit("Amazon").alias("platform"), sku.alias("clean_platform_sku"), sku.alias("erp_sku"), F.lit("").alias("master_sku"),
        F.when(kept, money("product_sales", "promotional_rebates", "shipping_credits")).otherwise(0).alias("gmv"),
        F.when(kind == "refund", money("product_sales")).otherwise(0).alias("refunds"),
        money("selling_fees", "fba_fees", "other_transaction_fees").alias("fees"), money("total").alias("net_proceeds"))
    named = feeds.attach_sku_master(feeds.map_sku(rows, mapping_dim), master_dim)
    amounts = ["gmv", "refunds", "fees", "net_proceeds"]
    sums = named.groupBy("month", F.when(F.col("has_order"), F.col("master_sku")).otherwise("").alias("master_sku")).agg(
        *[F.sum(a).alias(a) for a in amounts])
    return sums.select("month", "master_sku", *[F.col(a).cast("double").alias(a) for a in amounts],
                       F.when(F.col("gmv") != 0, F.col("net_proceeds").cast("double") / F.col("gmv").cast("double")).alias("margin"))


def temu_open_orders(settlement: DataFrame, order_info: DataFrame) -> DataFrame:
    """Temu orders that no settled file covers, with the money still due in each unsettled file.

    Orders that stand in no settlement file at all have the status `missing` and no amount.
    """
    due = F.col("sales") - F.abs("sales_reversal") + F.col("shipping") - F.abs("shipping_reversal")
    files = (temu.temu_lines(settlement).groupBy("source_file", "order_id")
             .agg(*[F.sum(c).alias(c) for c in ("sales", "sales_reversal", "shipping", "shipping_reversal")],
                  F.max(F.col("settlement_status") == "Settled").alias("settled"))
             .select("source_file", "order_id", due.cast("double").alias("amount_due"), "settled"))
    dates = (temu.order_info_rows(order_info).filter("order_id <> ''")
             .groupBy("order_id").agg(F.min("order_date").alias("order_date")))
    closed = F.max(F.coalesce("settled", F.lit(False))).over(Window.partitionBy("order_id"))
    return (files.join(dates, "order_id", "full").withColumn("closed", closed).filter("not closed")
            .select("order_id", "source_file", F.when(F.col("source_file").isNull(), "missing").otherwise("unsettled").alias("status"),
                    "order_date", "amount_due"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their support and lift over all orders.

    Orders with the same products are counted as one basket before pairs are formed, so common
    combinations cost no more than rare ones.
    """
    baskets = materialize(
        lines.filter(C.clean_text("master_sku") != "").groupBy("platform", "order_id")
        .agg(F.array_sort(F.collect_set("master_sku")).alias("skus")).groupBy("skus").agg(F.count("*").alias("orders")))
    single = baskets.select(F.explode("skus").alias("sku"), "orders").groupBy("sku").agg(F.sum("orders").alias("orders"))
    pairs = (baskets.filter(F.size("skus") > 1).select("skus", "orders", F.posexplode("skus").alias("at", "sku_a"))
             .select("sku_a", "orders", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.sum("orders").alias("orders")))
    total = baskets.agg(F.sum("orders")).first()[0] or 0
    return (pairs.join(single.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
            .join(single.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def refund_matches(amazon: DataFrame) -> DataFrame:
    """Each Amazon refund with the sale it takes back: the last one of that order and SKU at or before its date.

    Among sales of equal date the last in file order counts. A refund without a date or an earlier sale keeps
    nulls. The last sale is looked up within the day first and carried over from earlier days, so the rows of
    one order that never ends are spread by day.
    """
    kind = F.lower(C.clean_text("type"))
    rows = amazon.filter(feeds.amazon_kept(amazon) & kind.isin("refund", "order")).select(
        "source_file", "row_no", C.clean_text("order_id").alias("order_id"), C.clean_sku(C.clean_text("sku")).alias("sku"),
        (kind == "refund").alias("refund"), C.parse_timestamp("date_time").alias("at"), C.parse_money("product_sales").alias("money"))
    rows = rows.filter("refund or at is not null").withColumn("day", F.col("at").cast("date"))
    sale = F.when(~F.col("refund"), F.struct("at", F.col("source_file").alias("file"), F.col("row_no").alias("row"), "money"))
    keys = ["order_id", "sku", "day"]
    within = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("order_id", "sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys).agg(F.max(sale).alias("last")).withColumn("before", F.max("last").over(earlier)).drop("last")
    found = (rows.withColumn("same_day", F.max(sale).over(within)).filter("refund").join(days.filter("day is not null"), keys, "left")
             .withColumn("sale", F.when(F.col("at").isNotNull(), F.coalesce("same_day", "before"))))
    return found.select("source_file", "row_no", "order_id", "sku", F.col("money").cast("double").alias("refunded"),
                        F.col("sale.file").alias("sale_file"), F.col("sale.row").alias("sale_row_no"),
                        F.col("sale.money").cast("double").alias("sold"),
                        F.extract(F.lit("DAY"), F.col("at") - F.col("sale.at")).cast("long").alias("days"))


def gmv_alerts(fact_order: DataFrame, window: int = 28, width: float = 5) -> DataFrame:
    """Days on which a platform's GMV left the band of the `window` days before it.

    The band is the median of those days, plus and minus `width` times the median distance from it. Days
    without orders count with 0, the first `window` days of a platform are not judged, and sums are exact.
    """
    money = "decimal(28,6)"
    sums = (fact_order.filter("order_date is not null").groupBy("platform", F.col("order_date").cast("date").alias("day"))
            .agg(F.sum(F.col("gmv_incl_shipping_tax").cast(money)).cast(money).alias("sum")))
    calendar = sums.groupBy("platform").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    days = calendar.join(sums, ["platform", "day"], "left").withColumn("gmv", F.coalesce("sum", F.lit(0).cast(money)))

    def median(values: str):
        ordered = F.array_sort(values)
        return ((F.get(ordered, F.lit((window - 1) // 2)) + F.get(ordered, F.lit(window // 2))) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(30,8)")

    before = Window.partitionBy("platform").orderBy("day").rowsBetween(-window, -1)
    return (days.withColumn("past", F.collect_list("gmv").over(before)).filter(F.size("past") == window)
            .withColumn("expected", median("past"))
            .withColumn("distances", F.transform("past", lambda x: F.abs(x - F.col("expected")))).withColumn("spread", median("distances"))
            .filter(F.abs(F.col("gmv") - F.col("expected")) > F.col("spread") * F.lit(str(width)).cast("decimal(7,3)"))
            .select("platform", "day", *[F.col(c).cast("double").alias(c) for c in ("gmv", "expected", "spread")],
                    F.when(F.col("gmv") > F.col("expected"), "high").otherwise("low").alias("direction")))


def delivered_once(rows: DataFrame) -> DataFrame:
    """Export rows without those delivered again in another file.

    Rows that agree in every cell, whatever their file and place, stay only in the file that holds most of
    them (of several, the first by name), so repeats within a file stay.
    """
    # Each cell with its length before it, so that no two rows of different cells give the same text.
    cells = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
             for c in rows.columns if c not in ("source_file", "row_no")]
    marked = rows.withColumn("_cells", F.sha2(F.concat(*cells), 256)).withColumn("_file", F.coalesce("source_file", F.lit("")))
    kept = (marked.groupBy("_cells", "_file").agg(F.count("*").alias("n")).groupBy("_cells")
            .agg(F.min(F.struct(-F.col("n"), F.col("_file").alias("_file")))["_file"].alias("_file")))
    return marked.join(kept, ["_cells", "_file"], "left_semi").select(*rows.columns)


def gmv_without_double_counting(lines: DataFrame, amazon: DataFrame, tiktok: DataFrame, temu_settlement: DataFrame) -> DataFrame:
    """GMV per platform and month as reported, and with what was exported twice counted once.

    lines: the product lines of the mart. Amazon and TikTok rows count as in `delivered_once`. A Temu order
    counts from one settlement file: a settled one before an unsettled one, then the one with its latest
    posting time, then the last by name.
    """
    posted = temu_settlement.select("source_file", "row_no", C.parse_timestamp("posting_time").alias("posted"))
    chosen = (temu.temu_lines(temu_settlement).join(posted, ["source_file", "row_no"])
              .groupBy("order_id", "source_file").agg(F.max(F.col("settlement_status") == "Settled").alias("settled"), F.max("posted").alias("posted"))
              .groupBy("order_id").agg(F.max(F.struct("settled", "posted", "source_file"))["source_file"].alias("source_file")))
    month, amount = C.month_key("order_date").alias("month"), F.col("gmv_incl_shipping_tax").cast("decimal(28,6)").alias("gmv")
    once = [base(delivered_once(rows)).select("platform", month, amount)
            for base, rows in ((feeds.amazon_base, amazon), (feeds.tiktok_base, tiktok))]
    once.append(lines.filter("platform = 'Temu'").join(chosen, ["order_id", "source_file"], "left_semi").select("platform", month, amount))
    reported = lines.select("platform", month, amount.alias("reported"))
    for part in once:
        reported = reported.unionByName(part, allowMissingColumns=True)
    sums = reported.groupBy("platform", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reported", "gmv")])
    return sums.select("platform", "month", F.col("reported").cast("double").alias("gmv_reported"), F.col("gmv").cast("double").alias("gmv"),
                       (F.col("reported") - F.col("gmv")).cast("double").alias("double_counted"))


def gmv_cells(fact_product: DataFrame, precision: int = 14) -> DataFrame:
    """GMV and a sketch of the distinct orders of each platform, month and product family.

    The sketches (HyperLogLog with 2^precision registers, standard error below 1 %) are small, can be stored,
    and combine over any choice of cells with the same error.
    """
    return fact_product.groupBy("platform", "month", "product_family").agg(
        F.sum(F.col("gmv_incl_shipping_tax").cast("decimal(28,6)")).alias("gmv"), F.hll_sketch_agg("order_id", F.lit(precision)).alias("orders"))


def gmv_cube(cells: DataFrame) -> DataFrame:
    """GMV and estimated distinct orders for every combination of platform, month and family, with all subtotals.

    `level` names the dimensions of a row; the others are null in it. The grand total has an empty level.
    """
    names = ["platform", "month", "product_family"]
    level = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
    return cells.cube(*names).agg(level.alias("level"), F.sum("gmv").cast("double").alias("gmv"),
                                  F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders")) \
        .select("level", *names, "gmv", "orders")


def suggest_erp_sku(unknown: DataFrame, sku_names: DataFrame, candidates: DataFrame, candidate_names: DataFrame,
                    mapping_dim: DataFrame, least: float = 0.5) -> DataFrame:
    """ERP SKUs for platform SKUs that the SKU master doesn't know, for a person to confirm.

    unknown: platform, clean_platform_sku. sku_names: the same and name. candidates: erp_sku.
    candidate_names: erp_sku, name. A known mapping decides; otherwise the candidates whose name has the largest
    share of its words in a name of the SKU, at least `least` of them, then the most shared words. SKUs without
    any suggestion keep one row of nulls.

    Names are compared once for each distinct set of words. A pair that shares at least `least` of the
    candidate's words shares one of its rarest ones, so only these are looked up and common words never meet.
    Names are cut into words only after their SKU was found to be in question, and each name once.
    """
    sku = ["platform", "clean_platform_sku"]
    mapped = (unknown.join(mapping_dim.select(*sku, "erp_sku"), sku).join(candidates, "erp_sku", "left_semi").distinct()
              .select(*sku, "erp_sku", F.lit("mapping").alias("basis"), F.lit(1.0).alias("score")))
    open_skus = unknown.join(mapped, sku, "left_anti")

    def worded(names: DataFrame, keys: list[str]) -> DataFrame:
        words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("name"), r"(?U)[\s,]+"), lambda w: w != "")))
        return materialize(names.select(*keys, "name").distinct()).select(*keys, words.alias("words")).filter("size(words) > 0").distinct()

    asked = materialize(worded(sku_names.join(open_skus, sku, "left_semi"), sku))
    offered = materialize(worded(candidate_names.join(candidates, "erp_sku", "left_semi"), ["erp_sku"]))
    own = offered.select("words").distinct()
    uses = own.select(F.explode("words").alias("word")).groupBy("word").count()
    ranked = (own.select("words", F.explode("words").alias("word")).join(uses, "word")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("count", "word")))["word"].alias("rare")))
    index = ranked.select(F.col("words").alias("theirs"), F.explode(F.slice(
        "rare", F.lit(1), F.size("rare") - F.ceil(F.size("rare") * F.lit(least)).cast("int") + 1)).alias("word"))
    shared = F.size(F.array_intersect("words", "theirs"))
    pairs = (asked.select("words").distinct().select("words", F.explode("words").alias("word")).join(index, "word")
             .select("words", "theirs").distinct().withColumn("rank", F.struct((shared / F.size("theirs")).alias("score"), shared.alias("shared")))
             .filter(F.col("rank.score") >= least))
    best = pairs.groupBy("words").agg(F.max("rank").alias("rank")).join(asked, "words").groupBy(*sku).agg(F.max("rank").alias("rank"))
    named = (asked.join(best, sku).join(pairs, ["words", "rank"]).join(offered.withColumnRenamed("words", "theirs"), "theirs")
             .select(*sku, "erp_sku", F.lit("name").alias("basis"), F.col("rank.score").alias("score")).distinct())
    found = mapped.unionByName(named)
    return found.unionByName(unknown.join(found, sku, "left_anti"), allowMissingColumns=True)

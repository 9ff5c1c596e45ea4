"""DuckDB SQL stating what the mart jobs return, used to test the Spark jobs.

Each constant is one DuckDB `SELECT` over the landed tables registered as views
under their table names. They are written from the business rules directly
(window functions and ordered aggregates where the rules speak of file order),
not from the Spark plans. Amounts allocated by quantity share are carried to 6
decimals, as the mart stores them.
"""

from __future__ import annotations

from marketmart import rules
from marketmart.functions.cleaning import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def ct(x: str) -> str:
    """clean_text: null as '', Unicode whitespace trimmed."""
    return f"trim(coalesce(CAST({x} AS VARCHAR), ''), {_WS})"


def _plain(t: str) -> str:
    return f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"


def num(x: str, default: str | None = "1") -> str:
    t = ct(x)
    d = "NULL" if default is None else default
    return f"(CASE WHEN {_plain(t)} THEN CAST({t} AS DECIMAL(28,6)) ELSE {d} END)"


def money(x: str) -> str:
    s = f"coalesce(CAST({x} AS VARCHAR), '')"
    for ch in (",", "$", "¥", "￥", ")"):
        s = f"replace({s}, '{ch}', '')"
    s = f"replace({s}, '(', '-')"
    t = ct(s)
    return f"(CASE WHEN {_plain(t)} THEN CAST({t} AS DECIMAL(28,6)) ELSE 0 END)"


def zs(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR abs({x}) < 0.01 THEN 0 ELSE {x} END)"


def ts(x: str) -> str:
    t = f"regexp_replace(regexp_replace({ct(x)}, '\\s+', ' ', 'g'), '([AaPp][Mm]) [A-Za-z]{{1,6}}$', '\\1')"
    fmts = ("%b %d, %Y %I:%M:%S %p", "%m/%d/%Y %I:%M:%S %p", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M")
    return "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')" for f in fmts) + ")"


def csku(x: str) -> str:
    return ct(f"regexp_replace({ct(x)}, '(?i)-FB[MA]$', '')")


def std(x: str) -> str:
    return f"regexp_replace({ct(x)}, '\\.0$', '')"


def state(x: str) -> str:
    t = ct(x)
    key = ct(f"replace(upper({t}), '.', '')")
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.state_aliases().items())
    return (f"(CASE WHEN {t} = '' THEN '' ELSE coalesce(CASE {key} {cases} END, CASE {t} {cases} END, "
            f"CASE WHEN regexp_full_match({t}, '\\p{{L}}{{2}}') THEN {t} END, '') END)")


def month(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


def status_of(f: str) -> str:
    return f"(CASE WHEN lower({f}) LIKE '%unsettled%' OR {f} LIKE '%未结算%' THEN 'Unsettled' ELSE 'Settled' END)"


def joined(x: str, sep: str) -> str:
    """join_unique: distinct trimmed values, blanks and nan/none/null dropped, sorted, joined."""
    v = ct(x)
    return (f"coalesce(array_to_string(list_sort(list_distinct(list({v}) FILTER (WHERE {v} <> '' "
            f"AND lower({v}) NOT IN ('nan', 'none', 'null')))), '{sep}'), '')")


DIMENSIONS = f"""
md_rows AS (
  SELECT row_no, {std('erp_sku')} AS erp_sku, {ct('master_sku')} AS master_sku,
         nullif({ct('product_family')}, '') AS fam, nullif({ct('category')}, '') AS cat,
         {ct('flavor')} AS flavor, {ct('pack_size')} AS pack_size, {ct('unit_size')} AS unit_size,
         {ct('case_pack')} AS case_pack, {ct('status')} AS status
  FROM sku_master WHERE {std('erp_sku')} <> ''),
md_filled AS (
  SELECT *, coalesce(last_value(fam IGNORE NULLS) OVER w, '') AS product_family,
            coalesce(last_value(cat IGNORE NULLS) OVER w, '') AS category
  FROM md_rows WINDOW w AS (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
md AS (
  SELECT erp_sku, CASE WHEN master_sku = '' THEN erp_sku ELSE master_sku END AS master_sku, product_family,
         category, flavor, pack_size, unit_size, case_pack, status
  FROM (SELECT *, row_number() OVER (PARTITION BY erp_sku ORDER BY row_no) AS rn FROM md_filled) WHERE rn = 1),
mp AS (
  SELECT platform, clean_platform_sku, erp_sku, master_sku FROM (
    SELECT {ct('platform')} AS platform,
           CASE WHEN {csku('clean_platform_sku')} <> '' THEN {csku('clean_platform_sku')}
                ELSE {csku('platform_sku')} END AS clean_platform_sku,
           {ct('erp_sku')} AS erp_sku, {ct('master_sku')} AS master_sku, row_no
    FROM sku_mapping)
  QUALIFY row_number() OVER (PARTITION BY platform, clean_platform_sku ORDER BY row_no) = 1)"""


def _feed_lines(name: str, platform: str, table: str, keep: str, order_id: str, date: str, st: str, sku: str,
                gmv: str, ship: str, pdisc: str, sdisc: str, rank: int) -> str:
    return f"""
{name}_base AS (
  SELECT '{platform}' AS platform, {ct(order_id)} AS order_id, {ts(date)} AS order_date, {state(st)} AS state,
         {ct(sku)} AS platform_sku, {csku(sku)} AS clean_platform_sku, {num('quantity')} AS quantity,
         CAST({gmv} AS DECIMAL(28,6)) AS gmv_product, CAST({ship} AS DECIMAL(28,6)) AS shipping_revenue,
         CAST({pdisc} AS DECIMAL(28,6)) AS platform_discount, CAST({sdisc} AS DECIMAL(28,6)) AS seller_discount,
         '' AS settlement_status, source_file, row_no
  FROM {table} WHERE {keep}),
{name} AS (
  SELECT b.platform, b.order_id, b.order_date, b.state, b.platform_sku, b.clean_platform_sku,
         coalesce(nullif(b.clean_platform_sku, ''), nullif(mp.erp_sku, ''), '') AS erp_sku,
         coalesce(nullif(mp.master_sku, ''), nullif(md.master_sku, ''),
                  coalesce(nullif(b.clean_platform_sku, ''), nullif(mp.erp_sku, ''), '')) AS master_sku,
         coalesce(md.product_family, '') AS product_family, coalesce(md.category, '') AS category,
         coalesce(md.flavor, '') AS flavor, coalesce(md.pack_size, '') AS pack_size, b.quantity, b.gmv_product,
         b.shipping_revenue, b.gmv_product + b.shipping_revenue AS gmv_incl_shipping_tax, b.platform_discount,
         b.seller_discount, b.settlement_status, b.source_file,
         {rank} AS p_rank, b.row_no AS line, '' AS sub
  FROM {name}_base b
  LEFT JOIN mp ON mp.platform = b.platform AND mp.clean_platform_sku = b.clean_platform_sku
  LEFT JOIN md ON md.erp_sku = coalesce(nullif(b.clean_platform_sku, ''), nullif(mp.erp_sku, ''), ''))"""


AMAZON = _feed_lines(
    "amazon_lines", "Amazon", "amazon_settlement",
    f"{ct('order_id')} <> '' AND lower({ct('order_id')}) <> 'order id'",
    "order_id", "date_time", "order_state", "sku",
    f"{money('product_sales')} + {money('promotional_rebates')}", money("shipping_credits"), "0", "0", 0)

TIKTOK = _feed_lines(
    "tiktok_lines", "TikTok", "tiktok_orders",
    f"{ct('order_id')} <> '' AND lower({ct('order_id')}) NOT LIKE '%platform unique%' "
    f"AND lower({ct('order_id')}) NOT LIKE '%order id%' "
    f"AND lower(coalesce(seller_sku, '')) NOT LIKE '%seller sku input by the seller%'",
    "order_id", "created_time", "state", "seller_sku",
    money("sku_subtotal_after_discount"), money("shipping_fee_after_discount"), money("platform_discount"),
    money("seller_discount"), 1)

_SEPARATORS = "[\\x{4E00}-\\x{9FFF}\\s\\pZ\\x{0B}\\x{85},，;；/、]+"

TEMU = f"""
tl_filled AS (
  SELECT *, last_value(nullif({ct('po_number')}, '') IGNORE NULLS) OVER (
           PARTITION BY source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_id
  FROM temu_settlement),
temu_lines AS (
  SELECT source_file, row_no, order_id, {ct('sku_code')} AS platform_sku, {num('quantity')} AS quantity,
         {money('sales_proceeds')} AS sales, {money('sales_reversal')} AS sales_reversal,
         {money('shipping_proceeds')} AS shipping, {money('shipping_reversal')} AS shipping_reversal,
         {status_of('source_file')} AS settlement_status
  FROM tl_filled WHERE order_id IS NOT NULL),
fin_sums AS (
  SELECT source_file, order_id, sum(quantity) AS quantity,
         coalesce(array_to_string(list_sort(list_distinct(list(platform_sku) FILTER (
             WHERE platform_sku <> '' AND lower(platform_sku) <> 'nan'))), ' + '), '') AS platform_sku,
         {zs('(sum(sales) - abs(sum(sales_reversal))) * 1.25')} AS gmv_product,
         {zs('sum(shipping) - abs(sum(shipping_reversal))')} AS shipping_revenue,
         max(settlement_status) AS settlement_status, min(row_no) AS first_row
  FROM temu_lines GROUP BY source_file, order_id),
temu_order_financials AS (
  SELECT *, {zs('gmv_product + shipping_revenue')} AS gmv_incl_shipping_tax FROM fin_sums),
all_present AS (
  SELECT (SELECT count(*) FROM temu_order_info) > 0 AND (SELECT count(*) FROM warehouse_orders) > 0
         AND (SELECT count(*) FROM warehouse_products) > 0 AS ok),
oi AS (
  SELECT source_file, row_no, {ct('order_id')} AS order_id, province, {ts('order_created_time')} AS order_date,
         list_filter(string_split_regex(coalesce(batch_order_ids, ''), '{_SEPARATORS}'), lambda x: x <> '') AS toks
  FROM temu_order_info WHERE (SELECT ok FROM all_present)),
tok AS (
  SELECT source_file AS oi_file, row_no AS oi_row, order_id, province, order_date,
         unnest(CASE WHEN len(toks) > 0 THEN toks ELSE [NULL::VARCHAR] END) AS batch_id,
         unnest(CASE WHEN len(toks) > 0 THEN range(len(toks)) ELSE [0] END) AS tok_pos
  FROM oi),
wo AS (
  SELECT reference, warehouse_order, source_file AS wo_file, row_no AS wo_row FROM (
    SELECT {ct('order_reference')} AS reference, {ct('warehouse_order_id')} AS warehouse_order, source_file, row_no
    FROM warehouse_orders)
  QUALIFY row_number() OVER (PARTITION BY reference, warehouse_order ORDER BY source_file, row_no) = 1),
wp AS (
  SELECT warehouse_order, erp_sku, quantity, source_file AS wp_file, row_no AS wp_row FROM (
    SELECT {ct('warehouse_order_id')} AS warehouse_order, {std('erp_sku')} AS erp_sku,
           CAST({num('quantity')} AS DOUBLE) AS quantity, source_file, row_no
    FROM warehouse_products)
  QUALIFY row_number() OVER (PARTITION BY warehouse_order, erp_sku, quantity ORDER BY source_file, row_no) = 1),
bridge_all AS (
  SELECT tok.order_id, tok.batch_id, wo.warehouse_order, wp.erp_sku, wp.quantity, tok.province, tok.order_date,
         tok.oi_file, tok.oi_row, tok.tok_pos, wo.wo_file, wo.wo_row, wp.wp_file, wp.wp_row
  FROM tok
  LEFT JOIN wo ON wo.reference = tok.batch_id AND wo.reference <> ''
  LEFT JOIN wp ON wp.warehouse_order = wo.warehouse_order AND wp.warehouse_order <> ''),
bridge_first AS (
  SELECT * FROM bridge_all
  QUALIFY row_number() OVER (PARTITION BY order_id, batch_id, warehouse_order, erp_sku
                             ORDER BY oi_file, oi_row, tok_pos, wo_file NULLS FIRST, wo_row NULLS FIRST,
                                      wp_file NULLS FIRST, wp_row NULLS FIRST) = 1),
bridge AS (
  SELECT * FROM bridge_first
  WHERE coalesce(erp_sku, '') <> ''
     OR order_id NOT IN (SELECT order_id FROM bridge_first WHERE coalesce(erp_sku, '') <> '')),
bridge_attrs AS (
  SELECT order_id,
         coalesce(first({ct('province')} ORDER BY oi_file, oi_row, tok_pos, wo_file NULLS FIRST, wo_row NULLS FIRST,
                        wp_file NULLS FIRST, wp_row NULLS FIRST)
                  FILTER (WHERE {ct('province')} <> '' AND lower({ct('province')}) <> 'nan'), '') AS raw_state,
         min(order_date) AS order_date
  FROM bridge GROUP BY order_id),
bridge_order_attrs AS (SELECT order_id, {state('raw_state')} AS state, order_date FROM bridge_attrs),
bridge_components AS (
  SELECT order_id, erp_sku, sum(coalesce(quantity, 1)) AS quantity
  FROM bridge WHERE coalesce(erp_sku, '') <> '' GROUP BY order_id, erp_sku),
fallback_components AS (
  SELECT source_file, order_id, platform_sku, clean_platform_sku,
         CASE WHEN clean_platform_sku IN (SELECT erp_sku FROM md) THEN clean_platform_sku ELSE '' END AS erp_sku,
         CAST(quantity AS DOUBLE) AS quantity
  FROM (SELECT source_file, order_id, platform_sku, {csku('platform_sku')} AS clean_platform_sku,
               sum(quantity) AS quantity
        FROM temu_lines GROUP BY ALL)),
choose_components AS (
  SELECT f.source_file, f.order_id, f.platform_sku, {csku('f.platform_sku')} AS clean_platform_sku, b.erp_sku,
         CAST(b.quantity AS DOUBLE) AS quantity, true AS from_bridge
  FROM temu_order_financials f JOIN bridge_components b ON b.order_id = f.order_id
  UNION ALL
  SELECT source_file, order_id, platform_sku, clean_platform_sku, erp_sku, quantity, false AS from_bridge
  FROM fallback_components WHERE order_id NOT IN (SELECT order_id FROM bridge_components)),
attach_order_attrs AS (
  SELECT f.*, coalesce(a.state, '') AS state, a.order_date
  FROM temu_order_financials f LEFT JOIN bridge_order_attrs a ON a.order_id = f.order_id),
allocated AS (
  SELECT c.*, o.gmv_product AS order_gmv_product, o.shipping_revenue AS order_shipping_revenue,
         o.gmv_incl_shipping_tax AS order_gmv_incl_shipping_tax, o.state, o.order_date, o.settlement_status,
         o.first_row,
         CASE WHEN sum(c.quantity) OVER k > 0 THEN c.quantity / sum(c.quantity) OVER k
              ELSE 1.0 / count(*) OVER k END AS share
  FROM choose_components c JOIN attach_order_attrs o ON o.source_file = c.source_file AND o.order_id = c.order_id
  WINDOW k AS (PARTITION BY c.source_file, c.order_id)),
temu_alloc AS (
  SELECT *, round({zs('CAST(order_gmv_product AS DOUBLE) * share')}, 6) AS gmv_product,
            round({zs('CAST(order_shipping_revenue AS DOUBLE) * share')}, 6) AS shipping_revenue,
            round({zs('CAST(order_gmv_incl_shipping_tax AS DOUBLE) * share')}, 6) AS gmv_incl_shipping_tax
  FROM allocated),
temu_fact AS (
  SELECT 'Temu' AS platform, t.order_id, t.order_date, t.state, t.platform_sku, t.clean_platform_sku,
         coalesce(nullif(t.erp_sku, ''), nullif(mp.erp_sku, ''), '') AS erp_sku,
         coalesce(nullif(mp.master_sku, ''), nullif(md.master_sku, ''),
                  coalesce(nullif(t.erp_sku, ''), nullif(mp.erp_sku, ''), '')) AS master_sku,
         coalesce(md.product_family, '') AS product_family, coalesce(md.category, '') AS category,
         coalesce(md.flavor, '') AS flavor, coalesce(md.pack_size, '') AS pack_size, t.quantity,
         t.gmv_product, t.shipping_revenue, t.gmv_incl_shipping_tax, 0 AS platform_discount, 0 AS seller_discount,
         t.settlement_status, t.source_file, 2 AS p_rank, t.first_row AS line, t.erp_sku AS sub
  FROM temu_alloc t
  LEFT JOIN mp ON mp.platform = 'Temu' AND mp.clean_platform_sku = t.clean_platform_sku
  LEFT JOIN md ON md.erp_sku = coalesce(nullif(t.erp_sku, ''), nullif(mp.erp_sku, ''), ''))"""

LINE_COLUMNS = ("platform, order_id, order_date, state, platform_sku, clean_platform_sku, erp_sku, master_sku, "
                "product_family, category, flavor, pack_size, CAST(quantity AS DOUBLE) AS quantity, "
                "CAST(gmv_product AS DOUBLE) AS gmv_product, CAST(shipping_revenue AS DOUBLE) AS shipping_revenue, "
                "CAST(gmv_incl_shipping_tax AS DOUBLE) AS gmv_incl_shipping_tax, "
                "CAST(platform_discount AS DOUBLE) AS platform_discount, "
                "CAST(seller_discount AS DOUBLE) AS seller_discount, settlement_status, source_file")

FACT = f"""
fact_lines AS (
  SELECT * FROM amazon_lines UNION ALL BY NAME SELECT * FROM tiktok_lines UNION ALL BY NAME SELECT * FROM temu_fact),
fact_product AS (
  SELECT {LINE_COLUMNS}, {month('order_date')} AS month, p_rank, line, sub FROM fact_lines),
fact_order AS (
  SELECT platform, order_id, min(order_date) AS order_date,
         coalesce(first({ct('state')} ORDER BY p_rank, source_file, line, sub)
                  FILTER (WHERE {ct('state')} <> '' AND lower({ct('state')}) <> 'nan'), '') AS state,
         CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity,
         CAST({zs('sum(CAST(gmv_product AS DECIMAL(28,6)))')} AS DOUBLE) AS gmv_product,
         CAST({zs('sum(CAST(shipping_revenue AS DECIMAL(28,6)))')} AS DOUBLE) AS shipping_revenue,
         CAST({zs('sum(CAST(gmv_incl_shipping_tax AS DECIMAL(28,6)))')} AS DOUBLE) AS gmv_incl_shipping_tax,
         CAST({zs('sum(CAST(gmv_incl_shipping_tax AS DECIMAL(28,6)))')} AS DOUBLE) AS aov,
         {joined('settlement_status', '/')} AS settlement_status, {joined('source_file', '; ')} AS source_file,
         {month('min(order_date)')} AS month
  FROM fact_product GROUP BY platform, order_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_CORE = (DIMENSIONS, AMAZON, TIKTOK, TEMU, FACT)
_FO = "fact_order"

ORACLE_SQL: dict[str, str] = {
    "clean_text": f"SELECT source_file, row_no, {ct('seller_sku')} AS value FROM tiktok_orders",
    "parse_money": ("SELECT source_file, row_no, product_sales AS raw, "
                    f"CAST({money('product_sales')} AS DOUBLE) AS value FROM amazon_settlement"),
    "parse_number": ("SELECT source_file, row_no, quantity AS raw, "
                     f"CAST({num('quantity')} AS DOUBLE) AS value FROM amazon_settlement"),
    "month_key": f"SELECT source_file, row_no, {month(ts('date_time'))} AS month FROM amazon_settlement",
    "clean_sku": f"SELECT source_file, row_no, sku AS raw, {csku('sku')} AS value FROM amazon_settlement",
    "standardize_sku": f"SELECT source_file, row_no, erp_sku AS raw, {std('erp_sku')} AS value FROM warehouse_products",
    "normalize_state": (f"SELECT source_file, row_no, order_state AS raw, {state('order_state')} AS value "
                        "FROM amazon_settlement"),
    "canonical_platform": (
        f"SELECT row_no, platform AS raw, CASE replace(lower({ct('platform')}), ' ', '') WHEN 'amazon' THEN 'Amazon' "
        f"WHEN 'tiktok' THEN 'TikTok' WHEN 'temu' THEN 'Temu' ELSE {ct('platform')} END AS value FROM sku_mapping"),
    "bucket_unmapped": (
        f"SELECT row_no, flavor AS raw, CASE WHEN flavor IS NULL OR {ct('flavor')} = '' OR lower({ct('flavor')}) IN "
        "('nan', 'none', 'unknown', 'unmatched', 'other') THEN 'Unmapped SKU' ELSE flavor END AS value FROM sku_master"),
    "zero_small": (
        f"SELECT source_file, row_no, amount, {zs('amount')} AS value FROM (SELECT source_file, row_no, "
        f"CASE WHEN {ct('sales_reversal')} <> '' THEN CAST({money('sales_reversal')} AS DOUBLE) END AS amount "
        "FROM temu_settlement)"),
    "explode_batch_ids": (
        "SELECT source_file, row_no, CAST(pos AS BIGINT) AS position, token FROM (SELECT source_file, row_no, "
        "unnest(CASE WHEN len(toks) > 0 THEN toks ELSE [NULL::VARCHAR] END) AS token, "
        "unnest(CASE WHEN len(toks) > 0 THEN range(len(toks)) ELSE [0] END) AS pos FROM (SELECT source_file, row_no, "
        f"list_filter(string_split_regex(coalesce(batch_order_ids, ''), '{_SEPARATORS}'), lambda x: x <> '') AS toks "
        "FROM temu_order_info))"),
    "sku_master_dim": _with(DIMENSIONS) + "SELECT * FROM md",
    "sku_mapping_dim": _with(DIMENSIONS) + "SELECT * FROM mp",
    "fill_down_hierarchy": _with(DIMENSIONS) + "SELECT row_no, erp_sku, product_family, category FROM md_filled",
    "keep_first": (f"SELECT {std('erp_sku')} AS erp_sku, min(row_no) AS first_row_no, count(*) AS repeats "
                   f"FROM sku_master WHERE {std('erp_sku')} <> '' GROUP BY 1"),
    "fill_down_order_id": _with(TEMU.split("temu_lines AS")[0].rstrip().rstrip(",")) +
    "SELECT source_file, row_no, order_id FROM tl_filled WHERE order_id IS NOT NULL",
    "temu_order_financials": _with(DIMENSIONS, TEMU) + (
        "SELECT source_file, order_id, platform_sku, CAST(quantity AS DOUBLE) AS quantity, "
        "CAST(gmv_product AS DOUBLE) AS gmv_product, CAST(shipping_revenue AS DOUBLE) AS shipping_revenue, "
        "CAST(gmv_incl_shipping_tax AS DOUBLE) AS gmv_incl_shipping_tax, settlement_status "
        "FROM temu_order_financials"),
    "order_sku_bridge": _with(DIMENSIONS, TEMU) + (
        "SELECT order_id, batch_id, warehouse_order, erp_sku, quantity, province AS state, order_date FROM bridge"),
    "bridge_order_attrs": _with(DIMENSIONS, TEMU) + "SELECT * FROM bridge_order_attrs",
    "bridge_components": _with(DIMENSIONS, TEMU) + (
        "SELECT order_id, erp_sku, CAST(quantity AS DOUBLE) AS quantity FROM bridge_components"),
    "fallback_components": _with(DIMENSIONS, TEMU) + "SELECT * FROM fallback_components",
    "choose_components": _with(DIMENSIONS, TEMU) + "SELECT * FROM choose_components",
    "allocate_order_money": _with(DIMENSIONS, TEMU) + (
        "SELECT source_file, order_id, platform_sku, erp_sku, quantity, gmv_product, shipping_revenue, "
        "gmv_incl_shipping_tax FROM temu_alloc"),
    "amazon_lines": _with(DIMENSIONS, AMAZON) + f"SELECT {LINE_COLUMNS} FROM amazon_lines",
    "tiktok_lines": _with(DIMENSIONS, TIKTOK) + f"SELECT {LINE_COLUMNS} FROM tiktok_lines",
    "temu_fact": _with(*_CORE[:1], TEMU) + f"SELECT {LINE_COLUMNS} FROM temu_fact",
    "fact_product": _with(*_CORE) + (
        "SELECT * EXCLUDE (p_rank, line, sub) FROM fact_product"),
    "fact_order": _with(*_CORE) + "SELECT * FROM fact_order",
    "unmatched_sku": _with(*_CORE) + (
        "SELECT platform, platform_sku, clean_platform_sku, source_file, count(*) AS row_count FROM fact_product "
        f"WHERE {ct('erp_sku')} = '' GROUP BY ALL"),
    "cross_file_duplicate_orders": _with(*_CORE) + (
        "SELECT platform, order_id, count(DISTINCT source_file) AS file_count, "
        "array_to_string(list_sort(list_distinct(list(source_file))), '; ') AS files, "
        f"sum(gmv_incl_shipping_tax) AS gmv, {joined('settlement_status', '/')} AS statuses "
        "FROM fact_product GROUP BY platform, order_id HAVING count(DISTINCT source_file) >= 2"),
    "union_feeds": _with(*_CORE) + (
        "SELECT platform, source_file, count(*) AS row_count, sum(gmv_incl_shipping_tax) AS gmv_incl_shipping_tax "
        "FROM fact_product GROUP BY ALL"),
    "platform_mix": _with(*_CORE) + (
        "SELECT platform, gmv, CASE WHEN sum(gmv) OVER () <> 0 THEN gmv / sum(gmv) OVER () END AS share FROM ("
        f"SELECT platform, sum(gmv_incl_shipping_tax) AS gmv FROM {_FO} GROUP BY platform)"),
    "state_summary": _with(*_CORE) + (
        "SELECT state, sum(gmv_incl_shipping_tax) AS gmv, count(DISTINCT order_id) AS orders, "
        f"sum(gmv_incl_shipping_tax) / count(DISTINCT order_id) AS aov FROM {_FO} "
        "WHERE state <> '' AND NOT (platform = 'Temu' AND state = 'MA') GROUP BY state"),
    "active_month": _with(*_CORE) + f"SELECT {month('max(order_date)')} AS active_month FROM {_FO}",
}


def title_words(x: str) -> str:
    """Words split at whitespace, each capitalized, joined by one space."""
    return (f"coalesce(list_aggr(list_transform(list_filter(string_split_regex({ct(x)}, '\\s+'), lambda w: w <> ''), "
            f"lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' '), '')")


def product_title(flavor: str, pack: str, master: str) -> str:
    f = title_words(f"replace({ct(flavor)}, '_', ' ')")
    title = ct(f"regexp_replace({f} || ' ' || {ct(pack)}, '\\s+', ' ', 'g')")
    missing = (f"({ct(master)} = '' OR lower({ct(master)}) IN ('nan', 'none', 'unknown', 'unmatched') "
               f"OR {ct(flavor)} = '' OR {ct(pack)} = '' OR lower({title}) = 'other')")
    return f"(CASE WHEN {missing} THEN 'Unmapped SKU' ELSE {title} END)"


def bucket(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL OR {ct(x)} = '' OR lower({ct(x)}) IN "
            f"('nan', 'none', 'unknown', 'unmatched', 'other') THEN 'Unmapped SKU' ELSE {x} END)")


def dsum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(28,6))) AS DOUBLE)"


def _parse_month(x: str) -> str:
    t = ct(x)
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN strftime(try_strptime({t}, '%Y-%m-%d'), '%Y-%m') "
            f"WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN strftime(try_strptime({t}, '%Y/%m/%d'), '%Y-%m') "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}') THEN strftime(try_strptime({t} || '-1', '%Y-%m-%d'), '%Y-%m') END)")


def _canonical(t: str) -> str:
    k = f"replace(lower({t}), ' ', '')"
    return f"(CASE {k} WHEN 'amazon' THEN 'Amazon' WHEN 'tiktok' THEN 'TikTok' WHEN 'temu' THEN 'Temu' ELSE {t} END)"


TARGETS = f"""
target_dim AS (
  SELECT {_parse_month('month')} AS month, {_canonical(title_words(ct('channel')))} AS platform,
         CAST({num('target_usd', '0')} AS DOUBLE) AS target_gmv
  FROM gmv_targets WHERE {ct('channel')} <> ''),
am AS (SELECT {month('max(order_date)')} AS active_month FROM fact_order),
month_targets AS (
  SELECT platform, {dsum('target_gmv')} AS target_gmv FROM target_dim WHERE month = (SELECT active_month FROM am)
  GROUP BY platform),
summary AS (
  SELECT platform, {dsum('gmv_incl_shipping_tax')} AS gmv, count(DISTINCT order_id) AS orders
  FROM fact_order GROUP BY platform),
summary_t AS (
  SELECT s.platform, s.gmv, s.orders, s.gmv / s.orders AS aov, coalesce(t.target_gmv, 0) AS target_gmv,
         CASE WHEN coalesce(t.target_gmv, 0) <> 0 THEN s.gmv / t.target_gmv END AS achievement,
         row_number() OVER (ORDER BY CASE s.platform WHEN 'Amazon' THEN 1 WHEN 'TikTok' THEN 2 WHEN 'Temu' THEN 3
                                     ELSE 4 END, s.platform) AS position
  FROM summary s LEFT JOIN month_targets t ON t.platform = s.platform)"""

_PE_COLS = ("p.platform, p.order_id, p.order_date, p.state, p.platform_sku, p.clean_platform_sku, p.erp_sku, "
            "md.master_sku, md.product_family, md.category, md.flavor, md.pack_size, p.quantity, p.gmv_product, "
            "p.shipping_revenue, p.gmv_incl_shipping_tax, p.platform_discount, p.seller_discount, "
            "p.settlement_status, p.source_file, p.month, p.bundle_sku, p.bundle_name, p.component_erp_sku, "
            "p.component_qty, p.is_bundle, p.analysis_erp_sku, p.analysis_quantity, md.unit_size, md.case_pack")

EXPANDED = f"""
bd AS (
  SELECT {ct('platform')} AS bp, {csku('platform_sku')} AS bc, {std('erp_sku')} AS be, {ct('bundle_sku')} AS bundle_sku,
         {ct('bundle_name')} AS bundle_name, {ct('component_erp_sku')} AS component_erp_sku,
         CAST({num('component_qty')} AS DOUBLE) AS component_qty
  FROM bundle_components),
pe0 AS (
  SELECT f.*, coalesce(b.bundle_sku, '') AS bundle_sku, coalesce(b.bundle_name, '') AS bundle_name,
         coalesce(b.component_erp_sku, '') AS component_erp_sku, coalesce(b.component_qty, 1.0) AS component_qty,
         b.bp IS NOT NULL AS is_bundle,
         CASE WHEN b.bp IS NOT NULL THEN b.component_erp_sku ELSE f.erp_sku END AS analysis_erp_sku,
         f.quantity * coalesce(b.component_qty, 1.0) AS analysis_quantity
  FROM fact_product f LEFT JOIN bd b ON b.bp = f.platform AND b.bc = f.clean_platform_sku AND b.be = f.erp_sku),
product_expanded AS (
  SELECT {_PE_COLS} FROM (SELECT * EXCLUDE (master_sku, product_family, category, flavor, pack_size, p_rank, line, sub)
                          FROM pe0) p
  LEFT JOIN md ON md.erp_sku = p.analysis_erp_sku),
titled AS (SELECT *, {product_title('flavor', 'pack_size', 'master_sku')} AS sku_title FROM product_expanded)"""


def _mix(dims: dict[str, int], by_platform: bool) -> str:
    keys = "platform, " if by_platform else ""
    where = "WHERE platform IN ('Amazon', 'TikTok', 'Temu')" if by_platform else ""
    parts = " UNION ALL ".join(
        f"SELECT {keys}'{d}' AS dimension, {bucket(d)} AS label, gmv_incl_shipping_tax, {n} AS keep FROM titled {where}"
        for d, n in dims.items())
    return f"""
longf AS ({parts}),
g AS (SELECT {keys}dimension, label, {dsum('gmv_incl_shipping_tax')} AS gmv, any_value(keep) AS keep
      FROM longf GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {keys}dimension ORDER BY gmv DESC, label) AS rank FROM g)
SELECT {keys}dimension, rank, label, gmv,
       CASE WHEN sum(gmv) OVER (PARTITION BY {keys}dimension) <> 0
            THEN gmv / sum(gmv) OVER (PARTITION BY {keys}dimension) END AS share
FROM r WHERE rank <= keep"""


_GEO = "state <> '' AND NOT (platform = 'Temu' AND state = 'MA')"
_ALL = (*_CORE, EXPANDED)

ORACLE_SQL.update({
    "product_expanded": _with(*_CORE, EXPANDED) + "SELECT * FROM product_expanded",
    "target_dim": _with(TARGETS.split("am AS")[0].rstrip().rstrip(",")) + "SELECT * FROM target_dim",
    "platform_summary": _with(*_CORE, TARGETS) + (
        "SELECT position, platform, gmv, orders, aov, target_gmv, achievement FROM summary_t"),
    "target_progress": _with(*_CORE, TARGETS) + (
        "SELECT platform, achievement, greatest(0.0, least(coalesce(achievement, 0.0), 1.0)) AS progress "
        "FROM summary_t"),
    "join_targets": _with(*_CORE, TARGETS) + "SELECT platform, target_gmv FROM summary_t",
    "platform_pillars": _with(*_CORE, TARGETS) + (
        "SELECT c.position, c.platform, coalesce(s.gmv, 0.0) AS gmv, coalesce(s.orders, 0) AS orders, "
        "coalesce(s.aov, 0.0) AS aov, coalesce(s.target_gmv, 0.0) AS target_gmv, s.achievement "
        "FROM (VALUES (1, 'Amazon'), (2, 'TikTok'), (3, 'Temu')) c(position, platform) "
        "LEFT JOIN summary_t s ON s.platform = c.platform"),
    "business_overview": _with(*_CORE, TARGETS) + (
        f"SELECT (SELECT active_month FROM am) AS active_month, {dsum('gmv_incl_shipping_tax')} AS total_gmv, "
        "count(DISTINCT order_id) AS orders, coalesce((SELECT sum(CAST(target_gmv AS DECIMAL(28,6))) FROM target_dim "
        "WHERE month = (SELECT active_month FROM am)), 0)::DOUBLE AS target_gmv, "
        f"CASE WHEN coalesce((SELECT sum(target_gmv) FROM target_dim WHERE month = (SELECT active_month FROM am)), 0) "
        f"<> 0 THEN {dsum('gmv_incl_shipping_tax')} / (SELECT CAST(sum(CAST(target_gmv AS DECIMAL(28,6))) AS DOUBLE) "
        "FROM target_dim WHERE month = (SELECT active_month FROM am)) END AS achievement FROM fact_order"),
    "monthly_platform_achievement": _with(*_CORE, TARGETS) + (
        f"SELECT coalesce(s.month, t.month) AS month, coalesce(s.platform, t.platform) AS platform, "
        "coalesce(s.gmv, 0.0) AS gmv, coalesce(s.orders, 0) AS orders, "
        "CASE WHEN coalesce(s.orders, 0) <> 0 THEN s.gmv / s.orders END AS aov, coalesce(t.target_gmv, 0.0) AS target_gmv, "
        "CASE WHEN coalesce(t.target_gmv, 0) <> 0 THEN coalesce(s.gmv, 0.0) / t.target_gmv END AS achievement "
        f"FROM (SELECT month, platform, {dsum('gmv_incl_shipping_tax')} AS gmv, count(DISTINCT order_id) AS orders "
        "FROM fact_order WHERE month IS NOT NULL GROUP BY ALL) s FULL OUTER JOIN "
        f"(SELECT month, platform, {dsum('target_gmv')} AS target_gmv FROM target_dim WHERE month IS NOT NULL "
        "GROUP BY ALL) t ON s.month = t.month AND s.platform = t.platform"),
    "geo_filter": _with(*_CORE) + f"SELECT platform, order_id, state FROM fact_order WHERE {_GEO}",
    "filter_domain": _with(*_CORE) + (
        "SELECT [x FOR x IN ['Amazon', 'TikTok', 'Temu'] IF list_contains(present, x)] AS platforms, first_date, "
        "last_date, states FROM (SELECT list(DISTINCT platform) AS present, min(order_date) AS first_date, "
        f"max(order_date) AS last_date, coalesce((SELECT list_sort(list(DISTINCT state)) FROM fact_order WHERE {_GEO}), "
        "[]) AS states FROM fact_order)"),
    "dimension_mix": _with(*_ALL).rstrip() + "," + _mix({"sku_title": 10, "flavor": 8}, False),
    "dimension_mix_by_platform": _with(*_ALL).rstrip() + "," + _mix({"sku_title": 8, "flavor": 8, "pack_size": 10},
                                                                     True),
    "sku_leaderboard": _with(*_ALL) + (
        "SELECT platform, rank, master_sku, sku_title, flavor, pack_size, gmv, gmv_product, quantity FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY platform ORDER BY gmv DESC, master_sku NULLS LAST, "
        "sku_title NULLS LAST, flavor NULLS LAST, pack_size NULLS LAST) AS rank FROM ("
        f"SELECT platform, master_sku, sku_title, flavor, pack_size, {dsum('gmv_incl_shipping_tax')} AS gmv, "
        f"{dsum('gmv_product')} AS gmv_product, {dsum('analysis_quantity')} AS quantity FROM titled GROUP BY ALL)) "
        "WHERE rank <= 3"),
    "state_top_skus": _with(*_ALL) + (
        "SELECT state, rank, master_sku, gmv_product, quantity FROM (SELECT *, row_number() OVER (PARTITION BY state "
        "ORDER BY gmv_product DESC, master_sku NULLS LAST) AS rank FROM (SELECT state, master_sku, "
        f"{dsum('gmv_product')} AS gmv_product, {dsum('analysis_quantity')} AS quantity FROM product_expanded "
        f"WHERE {_GEO} GROUP BY ALL)) WHERE rank <= 3"),
    "state_top_flavors": _with(*_ALL) + (
        "SELECT state, rank, flavor, gmv_product, quantity FROM (SELECT *, row_number() OVER (PARTITION BY state "
        "ORDER BY gmv_product DESC, flavor) AS rank FROM (SELECT state, coalesce(flavor, '') AS flavor, "
        f"{dsum('gmv_product')} AS gmv_product, {dsum('analysis_quantity')} AS quantity FROM product_expanded "
        f"WHERE {_GEO} GROUP BY ALL)) WHERE rank <= 3"),
    "bundle_summary": _with(*_CORE) + (
        "SELECT platform, platform_sku, platform_sku AS bundle_name, gmv, orders, quantity, "
        "CASE WHEN orders <> 0 THEN gmv / orders END AS aov FROM (SELECT platform, coalesce(platform_sku, '') AS "
        f"platform_sku, {dsum('gmv_incl_shipping_tax')} AS gmv, count(DISTINCT order_id) AS orders, "
        f"{dsum('quantity')} AS quantity FROM fact_product WHERE (SELECT count(*) FROM bundle_components) > 0 "
        "GROUP BY ALL)"),
    "join_margins": _with(*_ALL) + (
        "SELECT g.master_sku, u.profit_margin FROM (SELECT DISTINCT master_sku FROM product_expanded) g LEFT JOIN ("
        f"SELECT master_sku, CAST({num('profit_margin', None)} AS DOUBLE) AS profit_margin FROM unit_economics "
        "QUALIFY row_number() OVER (PARTITION BY master_sku ORDER BY row_no) = 1) u ON u.master_sku = g.master_sku"),
    "product_quadrant": _with(*_ALL) + (
        f", g AS (SELECT master_sku, {dsum('gmv_product')} AS gmv_product, {dsum('analysis_quantity')} AS quantity, "
        "count(DISTINCT order_id) AS orders FROM product_expanded GROUP BY master_sku), "
        f"u AS (SELECT master_sku, CAST({num('profit_margin', None)} AS DOUBLE) AS profit_margin FROM unit_economics "
        "QUALIFY row_number() OVER (PARTITION BY master_sku ORDER BY row_no) = 1), "
        "j AS (SELECT g.*, u.profit_margin FROM g LEFT JOIN u ON u.master_sku = g.master_sku), "
        "s AS (SELECT bool_or(profit_margin IS NOT NULL) AS has_m, avg(gmv_product) AS x_mean, "
        "avg(profit_margin) AS m_mean, avg(quantity) AS q_mean FROM j), "
        "y AS (SELECT j.*, s.*, CASE WHEN s.has_m THEN j.profit_margin ELSE j.quantity END AS yv, "
        "CASE WHEN s.has_m THEN s.m_mean ELSE s.q_mean END AS y_mean FROM j, s) "
        "SELECT master_sku, gmv_product, quantity, orders, profit_margin, "
        "CASE WHEN has_m THEN 'profit_margin' ELSE 'quantity' END AS y_axis, x_mean, y_mean, "
        "CASE WHEN yv IS NOT NULL THEN (CASE WHEN gmv_product >= x_mean THEN 'high' ELSE 'low' END) || '_' || "
        "(CASE WHEN yv >= y_mean THEN 'high' ELSE 'low' END) END AS quadrant FROM y"),
})
ORACLE_SQL["top_bundles"] = (
    ORACLE_SQL["bundle_summary"].replace("SELECT platform, platform_sku, platform_sku AS bundle_name",
                                         "SELECT * FROM (SELECT row_number() OVER (ORDER BY gmv DESC, platform, "
                                         "platform_sku) AS rank, platform, platform_sku, platform_sku AS bundle_name", 1)
    + ") WHERE rank <= 20")


def _amazon_keep() -> str:
    return f"{ct('order_id')} <> '' AND lower({ct('order_id')}) <> 'order id'"


def _tiktok_keep() -> str:
    return (f"{ct('order_id')} <> '' AND lower({ct('order_id')}) NOT LIKE '%platform unique%' "
            f"AND lower({ct('order_id')}) NOT LIKE '%order id%' "
            f"AND lower(coalesce(seller_sku, '')) NOT LIKE '%seller sku input by the seller%'")


_MAPPED = (
    "SELECT feed, b.source_file, b.row_no, b.clean_platform_sku, "
    "coalesce(nullif(b.clean_platform_sku, ''), nullif(mp.erp_sku, ''), '') AS erp_sku, "
    "coalesce(nullif(mp.master_sku, ''), '') AS master_sku, mp.platform IS NOT NULL AS mapped "
    "FROM (SELECT 'amazon' AS feed, * FROM amazon_lines_base UNION ALL BY NAME "
    "SELECT 'tiktok' AS feed, * FROM tiktok_lines_base) b "
    "LEFT JOIN mp ON mp.platform = b.platform AND mp.clean_platform_sku = b.clean_platform_sku")

_FILES = f"""
files AS (
  SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM (SELECT DISTINCT file_path FROM export_rows)),
manifest AS (
  SELECT file_path, name, lower(regexp_extract(name, '(\\.[^./]*)$', 1)) AS extension FROM files),
classified AS (
  SELECT file_path, name, extension,
    CASE {" ".join(
        f"WHEN {' OR '.join(f'contains({tx}, {chr(39)}{p}{chr(39)})' for p in pats)} THEN '{role}'"
        for role, pats in rules.FEED_ROLE_PATTERNS + rules.DIMENSION_ROLE_PATTERNS
        for tx in [("translate(lower(name), '_-', '  ')" if role in rules.DIMENSION_ROLES else "lower(name)")])}
    END AS role,
    extension <> '.xls' AS supported
  FROM manifest WHERE extension IN ('.csv', '.xlsx', '.xls') AND NOT starts_with(name, '~$'))"""

ORACLE_SQL.update({
    "drop_non_data_rows": (f"SELECT 'amazon' AS feed, source_file, row_no FROM amazon_settlement WHERE {_amazon_keep()} "
                           f"UNION ALL SELECT 'tiktok', source_file, row_no FROM tiktok_orders WHERE {_tiktok_keep()}"),
    "temu_lines": _with(*_CORE[:1], TEMU) + (
        "SELECT source_file, row_no, order_id, platform_sku, CAST(quantity AS DOUBLE) AS quantity, "
        "CAST(sales AS DOUBLE) AS sales, CAST(sales_reversal AS DOUBLE) AS sales_reversal, "
        "CAST(shipping AS DOUBLE) AS shipping, CAST(shipping_reversal AS DOUBLE) AS shipping_reversal, "
        "settlement_status FROM temu_lines"),
    "join_unique": _with(*_CORE[:1], TEMU) + (
        f"SELECT order_id, {joined('settlement_status', '/')} AS statuses, {joined('source_file', '; ')} AS files "
        "FROM temu_lines GROUP BY order_id"),
    "first_non_blank": (
        f"SELECT {ct('order_id')} AS order_id, coalesce(first({ct('province')} ORDER BY source_file, row_no) "
        f"FILTER (WHERE {ct('province')} <> '' AND lower({ct('province')}) <> 'nan'), '') AS state "
        f"FROM temu_order_info GROUP BY {ct('order_id')}"),
    "attach_order_attrs": _with(*_CORE[:1], TEMU) + (
        "SELECT source_file, order_id, platform_sku, CAST(quantity AS DOUBLE) AS quantity, "
        "CAST(gmv_product AS DOUBLE) AS gmv_product, CAST(shipping_revenue AS DOUBLE) AS shipping_revenue, "
        "CAST(gmv_incl_shipping_tax AS DOUBLE) AS gmv_incl_shipping_tax, settlement_status, state, order_date "
        "FROM attach_order_attrs"),
    "attach_order_money": _with(*_CORE[:1], TEMU) + (
        "SELECT source_file, order_id, platform_sku, erp_sku, quantity, "
        "CAST(order_gmv_product AS DOUBLE) AS order_gmv_product, "
        "CAST(order_shipping_revenue AS DOUBLE) AS order_shipping_revenue, "
        "CAST(order_gmv_incl_shipping_tax AS DOUBLE) AS order_gmv_incl_shipping_tax, state, order_date, "
        "settlement_status FROM allocated"),
    "map_sku": _with(DIMENSIONS, AMAZON, TIKTOK) + _MAPPED,
    "attach_sku_master": _with(DIMENSIONS, AMAZON, TIKTOK) + (
        "SELECT 'amazon' AS feed, source_file, line AS row_no, erp_sku, master_sku, product_family, category, flavor, "
        "pack_size FROM amazon_lines UNION ALL SELECT 'tiktok', source_file, line, erp_sku, master_sku, "
        "product_family, category, flavor, pack_size FROM tiktok_lines"),
    "bridge_inputs": (
        f"SELECT 'order_info' AS kind, source_file, row_no, {ct('order_id')} AS order_id, batch_order_ids AS batch_ids, "
        f"province AS state, {ts('order_created_time')} AS order_date, NULL::VARCHAR AS reference, "
        "NULL::VARCHAR AS warehouse_order, NULL::VARCHAR AS erp_sku, NULL::DOUBLE AS quantity FROM temu_order_info "
        "UNION ALL SELECT 'warehouse_orders', source_file, row_no, NULL, NULL, NULL, NULL, "
        f"{ct('order_reference')}, {ct('warehouse_order_id')}, NULL, NULL FROM warehouse_orders "
        "UNION ALL SELECT 'warehouse_products', source_file, row_no, NULL, NULL, NULL, NULL, NULL, "
        f"{ct('warehouse_order_id')}, {std('erp_sku')}, CAST({num('quantity')} AS DOUBLE) FROM warehouse_products"),
    "distinct_warehouse_rows": _with(*_CORE[:1], TEMU) + (
        "SELECT 'warehouse_orders' AS kind, reference, warehouse_order, NULL::VARCHAR AS erp_sku, "
        "NULL::DOUBLE AS quantity, wo_file AS source_file, wo_row AS row_no FROM wo UNION ALL "
        "SELECT 'warehouse_products', NULL, warehouse_order, erp_sku, quantity, wp_file, wp_row FROM wp"),
    "prune_bridge": _with(*_CORE[:1], TEMU) + (
        "SELECT order_id, count(*) FILTER (WHERE coalesce(erp_sku, '') <> '') AS sku_rows, "
        "count(*) FILTER (WHERE coalesce(erp_sku, '') = '') AS blank_rows, "
        "count(*) FILTER (WHERE coalesce(erp_sku, '') <> '') > 0 AS bridged, "
        "CASE WHEN count(*) FILTER (WHERE coalesce(erp_sku, '') <> '') > 0 "
        "THEN count(*) FILTER (WHERE coalesce(erp_sku, '') = '') ELSE 0 END AS dropped_rows "
        "FROM bridge_first GROUP BY order_id"),
    "parse_timestamp": (
        f"SELECT 'amazon' AS feed, source_file, row_no, date_time AS raw, {ts('date_time')} AS value "
        f"FROM amazon_settlement UNION ALL SELECT 'tiktok', source_file, row_no, created_time, {ts('created_time')} "
        f"FROM tiktok_orders UNION ALL SELECT 'order_info', source_file, row_no, order_created_time, "
        f"{ts('order_created_time')} FROM temu_order_info"),
    "conform_schema": ("SELECT coalesce(platform, '') AS platform, coalesce(platform_sku, '') AS platform_sku, "
                       "coalesce(clean_platform_sku, '') AS clean_platform_sku, coalesce(erp_sku, '') AS erp_sku, "
                       "coalesce(master_sku, '') AS master_sku, coalesce(notes, '') AS notes FROM sku_mapping"),
    "money_conservation_check": _with(*_CORE[:1], TEMU) + (
        "SELECT source_file, order_id, order_total, allocated_total, components, allocated_total - order_total AS "
        "difference, abs(allocated_total - order_total) <= 0.01 * greatest(components, 1) AS ok FROM ("
        "SELECT f.source_file, f.order_id, CAST(f.gmv_incl_shipping_tax AS DOUBLE) AS order_total, "
        "coalesce(CAST(a.total AS DOUBLE), 0.0) AS allocated_total, coalesce(a.n, 0) AS components "
        "FROM temu_order_financials f LEFT JOIN (SELECT source_file, order_id, sum(CAST(gmv_incl_shipping_tax AS "
        "DECIMAL(28,6))) AS total, count(*) AS n FROM temu_fact GROUP BY ALL) a "
        "ON a.source_file = f.source_file AND a.order_id = f.order_id)"),
    "unknown_sku_report": _with(*_CORE) + (
        "SELECT platform, platform_sku, clean_platform_sku, source_file, count(*) AS row_count, "
        f"{dsum('gmv_incl_shipping_tax')} AS gmv, CASE WHEN count(*) FILTER (WHERE {ct('erp_sku')} = '') = count(*) "
        "THEN 'blank' ELSE 'unknown' END AS reason FROM fact_product "
        f"WHERE {ct('erp_sku')} = '' OR erp_sku NOT IN (SELECT erp_sku FROM md) GROUP BY ALL"),
    "slice_facts": _with(*_CORE) + (
        "SELECT platform, order_id, order_date FROM fact_order WHERE platform IN ('Amazon', 'TikTok') AND "
        "(order_date IS NULL OR (order_date >= TIMESTAMP '2026-01-01' AND order_date < TIMESTAMP '2026-07-01'))"),
})


def _mart_counts(with_unit_economics: bool) -> str:
    counts = [
        ("fact_product", "SELECT count(*) FROM fact_product"),
        ("fact_order", "SELECT count(*) FROM fact_order"),
        ("product_expanded", "SELECT count(*) FROM product_expanded"),
        ("sku_master", "SELECT count(*) FROM md"),
        ("platform_sku_mapping", "SELECT count(*) FROM sku_mapping"),
        ("bundle_mapping", "SELECT count(*) FROM bundle_components"),
        ("target_table", "SELECT count(*) FROM target_dim"),
        ("unmatched_sku", f"SELECT count(*) FROM (SELECT DISTINCT platform, platform_sku, clean_platform_sku, "
                          f"source_file FROM fact_product WHERE {ct('erp_sku')} = '')"),
        ("source_notes", "SELECT 5"),
    ]
    if with_unit_economics:
        counts.append(("unit_economics", "SELECT count(*) FROM unit_economics"))
    body = " UNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(({q}) AS BIGINT) AS row_count"
                              for name, q in counts)
    return _with(*_CORE, EXPANDED, TARGETS.split("am AS")[0].rstrip().rstrip(",")) + body


MART_ROW_COUNTS_SQL = _mart_counts(False)
ORACLE_SQL.update({
    "build_mart": MART_ROW_COUNTS_SQL,
    "write_mart": MART_ROW_COUNTS_SQL,
    "load_mart": _mart_counts(True),
})

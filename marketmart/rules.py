"""Business constants of the sales mart.

Everything here is data, not logic: alias tables, markers, name patterns and
the numeric parameters whose defaults the jobs use. Jobs take these as
parameters so a team can change a rule without touching the code.
"""

from __future__ import annotations

PLATFORMS = ("Amazon", "TikTok", "Temu")

# Temu settlement sales are reported net of the platform's cut; the mart grosses
# them up by this factor to compare with the other marketplaces.
TEMU_SALES_FACTOR = "1.25"

# (platform, state) pairs left out of the geography page.
GEO_EXCLUDED_PAIRS = (("Temu", "MA"),)

# Amounts smaller than this in size count as zero.
ZERO_THRESHOLD = "0.01"

# Values that mean "no value" in exported text, compared lower-cased.
JOIN_UNIQUE_SKIP = ("nan", "none", "null")
PLACEHOLDER_MASTER = ("nan", "none", "unknown", "unmatched")
PLACEHOLDER_DIMENSION = ("nan", "none", "unknown", "unmatched", "other")
UNMAPPED_LABEL = "Unmapped SKU"

# US state aliases: USPS code, upper-case English name and Chinese name of the
# 50 states and DC, each row giving the code first. Extra Chinese spellings
# follow the state's row.
STATE_ALIAS_ROWS = (
    ("AL", "ALABAMA", "阿拉巴马"),
    ("AK", "ALASKA", "阿拉斯加"),
    ("AZ", "ARIZONA", "亚利桑那"),
    ("AR", "ARKANSAS", "阿肯色"),
    ("CA", "CALIFORNIA", "加利福尼亚", "加州"),
    ("CO", "COLORADO", "科罗拉多"),
    ("CT", "CONNECTICUT", "康涅狄格"),
    ("DE", "DELAWARE", "特拉华"),
    ("FL", "FLORIDA", "佛罗里达"),
    ("GA", "GEORGIA", "佐治亚", "乔治亚"),
    ("HI", "HAWAII", "夏威夷"),
    ("ID", "IDAHO", "爱达荷"),
    ("IL", "ILLINOIS", "伊利诺伊"),
    ("IN", "INDIANA", "印第安纳"),
    ("IA", "IOWA", "艾奥瓦", "爱荷华"),
    ("KS", "KANSAS", "堪萨斯"),
    ("KY", "KENTUCKY", "肯塔基"),
    ("LA", "LOUISIANA", "路易斯安那"),
    ("ME", "MAINE", "缅因"),
    ("MD", "MARYLAND", "马里兰"),
    ("MA", "MASSACHUSETTS", "马萨诸塞"),
    ("MI", "MICHIGAN", "密歇根"),
    ("MN", "MINNESOTA", "明尼苏达"),
    ("MS", "MISSISSIPPI", "密西西比"),
    ("MO", "MISSOURI", "密苏里"),
    ("MT", "MONTANA", "蒙大拿"),
    ("NE", "NEBRASKA", "内布拉斯加"),
    ("NV", "NEVADA", "内华达"),
    ("NH", "NEW HAMPSHIRE", "新罕布什尔"),
    ("NJ", "NEW JERSEY", "新泽西"),
    ("NM", "NEW MEXICO", "新墨西哥"),
    ("NY", "NEW YORK", "纽约"),
    ("NC", "NORTH CAROLINA", "北卡罗来纳"),
    ("ND", "NORTH DAKOTA", "北达科他"),
    ("OH", "OHIO", "俄亥俄"),
    ("OK", "OKLAHOMA", "俄克拉荷马"),
    ("OR", "OREGON", "俄勒冈"),
    ("PA", "PENNSYLVANIA", "宾夕法尼亚"),
    ("RI", "RHODE ISLAND", "罗德岛"),
    ("SC", "SOUTH CAROLINA", "南卡罗来纳"),
    ("SD", "SOUTH DAKOTA", "南达科他"),
    ("TN", "TENNESSEE", "田纳西"),
    ("TX", "TEXAS", "德克萨斯", "德州"),
    ("UT", "UTAH", "犹他"),
    ("VT", "VERMONT", "佛蒙特"),
    ("VA", "VIRGINIA", "弗吉尼亚"),
    ("WA", "WASHINGTON", "华盛顿"),
    ("WV", "WEST VIRGINIA", "西弗吉尼亚"),
    ("WI", "WISCONSIN", "威斯康星"),
    ("WY", "WYOMING", "怀俄明"),
    ("DC", "DISTRICT OF COLUMBIA", "华盛顿特区"),
)


def state_aliases() -> dict[str, str]:
    """Alias text -> two-letter code, built from STATE_ALIAS_ROWS."""
    out: dict[str, str] = {}
    for row in STATE_ALIAS_ROWS:
        for alias in row:
            out[alias] = row[0]
    return out


# Landed file roles, tried in this order; the first whose pattern occurs in the
# lower-cased file name wins. Dimension roles read `_` and `-` as spaces.
FEED_ROLE_PATTERNS = (
    ("order_info", ("订单信息", "order_info", "order info")),
    ("warehouse", ("谷仓", "gucang", "warehouse")),
    ("temu_settlement", ("temu", "settled", "结算")),
    ("amazon", ("amazon",)),
    ("tiktok", ("tiktok", "tik tok")),
)
DIMENSION_ROLE_PATTERNS = (
    ("sku_mapping", ("platform sku mapping", "平台sku映射", "sku mapping")),
    ("sku_master", ("sku master", "sku")),
    ("bundles", ("bundle", "组包")),
    ("targets", ("target",)),
)
DIMENSION_ROLES = tuple(role for role, _ in DIMENSION_ROLE_PATTERNS)
SUPPORTED_EXTENSIONS = (".csv", ".xlsx", ".xls")
UNSUPPORTED_EXTENSIONS = (".xls",)
UNSETTLED_PATTERNS = ("unsettled", "未结算")

# Header markers: the header row is the first of the top rows holding a cell
# equal to one of these (trimmed, lower-cased).
HEADER_MARKERS = {
    "amazon": ("order id", "sku", "product sales"),
    "sku_master": ("erp_sku",),
}
HEADER_SEARCH_ROWS = 20

# Canonical fields per feed, each with its header aliases in priority order.
# A header matches an alias when equal after trimming, ignoring case.
FIELD_ALIASES = {
    "amazon": {
        "order_id": ("order_id", "amazon-order-id", "Amazon Order Id", "Order ID", "order id"),
        "order_date": ("purchase-date", "Purchase Date", "order_date", "Order Date", "date/time", "Date"),
        "state": ("orderstate", "order state", "ship-state", "Ship State", "state", "State"),
        "platform_sku": ("sku", "SKU", "merchant-sku", "Merchant SKU"),
        "quantity": ("quantity-purchased", "Quantity", "quantity", "qty"),
        "product_sales": ("product_sales", "product sales", "Product Sales", "item-price", "Item Price"),
        "promotional_rebates": ("promotional_rebates", "promotional rebates", "Promotional Rebates",
                                "promotion-ids amount"),
        "shipping_credits": ("shipping_credits", "shipping credits", "Shipping Credits", "shipping-price",
                             "Shipping Price"),
    },
    "tiktok": {
        "order_id": ("order_id", "Order ID", "Order/adjustment ID", "订单号"),
        "order_date": ("Created Time", "Order Created Time", "order_date", "Order Date", "创建时间"),
        "state": ("State", "Province", "Recipient State", "收件人省/州"),
        "platform_sku": ("Seller sku input by the seller in the product system.", "Seller SKU", "Seller sku",
                         "SKU Seller Input", "商家SKU"),
        "quantity": ("Quantity", "SKU Quantity", "Qty", "数量"),
        "platform_discount": ("Total platform discount in this SKU ID.", "Total platform discount",
                              "Platform Discount"),
        "seller_discount": ("Total seller discount in this SKU ID.", "Total seller discount", "Seller Discount"),
        "sku_subtotal_after_discount": ("SKU Subtotal After Discount", "Sku Subtotal After Discount",
                                        "SKU subtotal after discount"),
        "shipping_fee_after_discount": ("Shipping Fee After Discount", "Shipping fee after discount"),
    },
    "temu_settlement": {
        "order_id": ("PO单号", "po_order_id", "order_id", "订单号"),
        "platform_sku": ("商品信息 * 销售件数 SKU货号", "SKU货号", "SKU ID", "商品信息 * 销售件数 SKU ID", "SKU", "sku",
                         "平台SKU", "商品编码"),
        "quantity": ("商品信息 * 销售件数 件数", "件数", "Quantity", "quantity"),
        "sales_proceeds": ("销售回款", "sales_return"),
        "sales_reversal": ("销售冲回", "sales_reversal"),
        "shipping_proceeds": ("运费回款", "shipping_return"),
        "shipping_reversal": ("运费冲回", "shipping_reversal"),
    },
    "order_info": {
        "batch_order_ids": ("批次订单号", "batch_order_id", "Batch Order No", "batch order number"),
        "order_id": ("订单号", "PO单号", "po_order_id"),
        "state": ("省份", "省/州", "state", "State"),
        "order_date": ("订单创建时间", "order_date", "Order Date"),
    },
    "warehouse_orders": {
        "order_reference": ("订单参考号", "order_reference_no", "Order Reference No"),
        "warehouse_order_id": ("谷仓订单号", "gucang_order_id", "GC Order No", "订单号"),
    },
    "warehouse_products": {
        "warehouse_order_id": ("谷仓订单号", "gucang_order_id", "GC Order No", "订单号"),
        "erp_sku": ("商品编码", "erp_sku", "SKU", "sku"),
        "quantity": ("数量", "quantity", "Qty"),
    },
    "sku_master": {
        "erp_sku": ("erp_sku", "erp sku", "商品编码"),
        "master_sku": ("master_sku", "master sku"),
        "product_family": ("product_family", "family"),
        "category": ("category",),
        "flavor": ("flavor", "flavor_en", "口味"),
        "pack_size": ("pack_size",),
        "unit_size": ("规格", "unit_size"),
        "case_pack": ("箱规", "case_pack"),
        "status": ("状态", "status"),
    },
    "sku_mapping": {
        name: (name,) for name in ("platform", "platform_sku", "clean_platform_sku", "erp_sku", "master_sku", "notes")
    },
    "bundles": {
        name: (name,) for name in ("platform", "platform_sku", "erp_sku", "bundle_sku", "bundle_name",
                                   "component_erp_sku", "component_qty")
    },
    "targets": {
        "month": ("month",),
        "platform": ("platform", "channel"),
        "target_gmv": ("target_gmv", "target_usd", "target_rmb"),
    },
}

# Sheet rules for warehouse workbooks.
WAREHOUSE_ORDER_SHEET = "Sheet1"
WAREHOUSE_ORDER_SHEET_HINT = "订单"
WAREHOUSE_PRODUCT_SHEET_HINTS = ("商品", "product")

# One fixed sentence per mart area, listed with the files behind it.
SOURCE_RULES = (
    ("Amazon", "Product GMV = product sales + promotional rebates; shipping revenue = shipping credits."),
    ("TikTok", "ERP SKU comes from the seller SKU, then the platform SKU mapping and the SKU master."),
    ("Temu", "Orders of settled and unsettled files both count towards GMV. Their ERP SKUs are the product codes of "
             "the warehouse orders that the order info names."),
    ("Config", "Optional dimension files that are absent are left empty, never invented."),
    ("Unmatched SKU", "Lines without an ERP SKU are reported, never guessed."),
)
UNMATCHED_REPORT_NAME = "unmatched_sku"

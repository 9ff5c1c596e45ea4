"""Column functions that clean exported text into typed values.

Every function takes and returns a `Column` and is built from native Spark
expressions only, so it stays inside whole-stage code generation and never
calls Python per row. Numbers are parsed as decimals so sums are exact and
independent of partitioning; reports cast to double at the end.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketmart import rules

# Parsed money and quantities: 6 decimals, ample integer digits for sums.
NUMBER = DecimalType(28, 6)

# Every Unicode whitespace character (tab, line breaks, no-break space, U+3000, ...),
# trimmed from both ends of exported text.
WHITESPACE = "".join(chr(c) for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680,
                                      *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


_PLAIN = (str, int, float, type(None))


def reusable(fn):
    """Reuse the expression built for the same column names and constants.

    Expressions over named columns are immutable and resolve against whichever plan
    uses them, so building each once per Spark context saves many driver round trips
    for wide projections. Calls with Column arguments are built afresh.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if not all(isinstance(a, _PLAIN) for a in (*args, *kwargs.values())):
            return fn(*args, **kwargs)
        key = (id(SparkContext._active_spark_context),
               args, tuple(sorted(kwargs.items())))
        hit = cache.get(key)
        if hit is None:
            hit = cache[key] = fn(*args, **kwargs)
        return hit

    return wrapper


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raw_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))


@reusable
def clean_text(c: Column | str) -> Column:
    """Null -> empty text; strip leading and trailing Unicode whitespace.

    A column whose text begins and ends with a visible ASCII character is left as it is, which is
    much cheaper than looking for every kind of whitespace.
    """
    t = _raw_text(c)
    trimmed = F.btrim(t, F.lit(WHITESPACE))
    if not isinstance(c, str):
        return trimmed
    return F.when(F.substring(t, 1, 1).between("!", "~") & F.substring(t, -1, 1).between("!", "~"), t).otherwise(trimmed)


@reusable
def nullif_blank(c: Column | str) -> Column:
    """Cleaned text, or null when it is empty."""
    t = clean_text(c)
    return F.when(t != "", t)


@reusable
def parse_plain_number(c: Column | str, kind: str = NUMBER.simpleString()) -> Column:
    """A trimmed plain decimal with optional sign as `kind`, else null."""
    t = clean_text(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(kind))


@reusable
def parse_money(c: Column | str, kind: str = NUMBER.simpleString()) -> Column:
    """Money text -> `kind`: drop `, $ ¥ ￥ )`, read `(` as minus; bad input -> 0.

    The mart sums amounts as NUMBER; as `double` a value keeps all its decimals.
    Only cells that are not plain numbers already are searched for symbols.
    """
    t = _raw_text(c)
    amount = F.when(t.rlike(_PLAIN_NUMBER), t).otherwise(clean_text(F.translate(t, "(,$¥￥)", "-")))
    return F.coalesce(F.when(amount.rlike(_PLAIN_NUMBER), amount.try_cast(kind)), F.lit(0).cast(kind))


@reusable
def money_or_null(c: Column | str) -> Column:
    """As parse_money, but unreadable or blank cells give null (for validation)."""
    stripped = F.translate(F.coalesce(_col(c).cast("string"), F.lit("")), "(,$¥￥)", "-")
    return parse_plain_number(stripped)


@reusable
def parse_number(c: Column | str, default: float | int | None = 1, kind: str = NUMBER.simpleString()) -> Column:
    """A plain number as `kind`, else `default` (null when default is None). No symbols are stripped."""
    parsed = parse_plain_number(c, kind)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(str(default)).cast(kind))


@reusable
def zero_small(c: Column | str, threshold: str = rules.ZERO_THRESHOLD) -> Column:
    """Null or |x| < threshold -> 0; other values unchanged (no rounding)."""
    x = _col(c)
    return F.when(x.isNull() | (F.abs(x) < F.lit(threshold).cast(NUMBER)), F.lit(0).cast(NUMBER)).otherwise(x)


@reusable
def zero_small_double(c: Column | str, threshold: float = float(rules.ZERO_THRESHOLD)) -> Column:
    """zero_small for double values."""
    x = _col(c)
    return F.when(x.isNull() | (F.abs(x) < F.lit(threshold)), F.lit(0.0)).otherwise(x)


_MONTH_ABBR = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _sql_map(pairs) -> Column:
    """A map literal from (key, value) text pairs, built as one SQL expression."""
    def q(x: str) -> str:
        return "'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr("map(" + ", ".join(f"{q(k)}, {q(v)}" for k, v in pairs) + ")")


def _months() -> Column:
    return _sql_map((m, str(i)) for i, m in enumerate(_MONTH_ABBR, start=1))


def _from_12_hours(t: Column, ts: Column) -> Column:
    """`ts`, read from the `h:mm:ss AM` in `t` as if it had 24 hours, at its right hour; null beyond 12 o'clock."""
    hour = F.substring_index(F.substring_index(t, ":", 1), " ", -1).try_cast("int")
    pm = F.upper(F.ltrim(F.substring_index(t, ":", -1), F.lit("0123456789 "))).startswith("P")
    shift = F.when(pm, 12).otherwise(0) - F.when(hour == 12, 12).otherwise(0)
    return F.when(hour.between(1, 12), ts + F.make_dt_interval(F.lit(0), shift))


@reusable
def parse_timestamp(c: Column | str) -> Column:
    """Lenient wall-clock timestamp parse; a trailing zone name is dropped, never applied.

    Shapes (one- or two-digit fields): `Mon d, yyyy h:mm:ss AM ZONE`, `M/d/yyyy h:mm:ss AM`,
    `yyyy-MM-dd HH:mm:ss`, `yyyy/M/d H:mm`. Anything else gives null. The fields are put into
    one order and read as wall-clock time, so the result never depends on the session time zone.
    """
    t = clean_text(c)
    p1 = r"^([A-Za-z]{3}) +(\d{1,2}), *(\d{4}) +(\d{1,2}):(\d{1,2}):(\d{1,2}) *([AaPp][Mm]) +[A-Za-z]{1,6}$"
    p2 = r"^(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}):(\d{1,2}) *([AaPp][Mm])$"
    p3 = r"^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$"
    p4 = r"^(\d{4})/(\d{1,2})/(\d{1,2}) +(\d{1,2}):(\d{1,2})$"

    def ordered(p: str, fields: str) -> Column:
        return F.regexp_replace(t, p, fields)

    month = F.try_element_at(_months(), F.lower(F.left(t, F.lit(3))))
    v1 = F.replace(ordered(p1, "$3-M-$2 $4:$5:$6"), F.lit("M"), month).try_cast("timestamp_ntz")
    v2 = ordered(p2, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    v3 = ordered(p3, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")
    v4 = ordered(p4, "$1-$2-$3 $4:$5:0").try_cast("timestamp_ntz")
    return (F.when(t.rlike(p1), _from_12_hours(t, v1)).when(t.rlike(p2), _from_12_hours(t, v2))
            .when(t.rlike(p3), v3).when(t.rlike(p4), v4).otherwise(F.lit(None).cast("timestamp_ntz")))


@reusable
def parse_month(c: Column | str) -> Column:
    """Target month text (`yyyy-MM-dd`, `yyyy/M/d`, `yyyy-MM`) -> `yyyy-MM`, null when unreadable."""
    t = clean_text(c)
    pats = (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", r"^(\d{4})-(\d{1,2})()$")
    out = F.lit(None).cast("string")
    for p in reversed(pats):
        y, m, d = (F.regexp_extract(t, p, i) for i in (1, 2, 3))
        day = F.when(d == "", F.lit("01")).otherwise(F.lpad(d, 2, "0"))
        date = F.format_string("%s-%s-%s", y, F.lpad(m, 2, "0"), day).try_cast("date")
        out = F.when(t.rlike(p), F.date_format(date, "yyyy-MM")).otherwise(out)
    return out


@reusable
def month_key(ts: Column | str) -> Column:
    """`yyyy-MM` of a wall-clock timestamp; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


@reusable
def clean_sku(c: Column | str) -> Column:
    """Trim, drop one trailing -FBM or -FBA in any case, trim again."""
    return clean_text(F.regexp_replace(clean_text(c), r"(?i)-FB[MA]\z", ""))


@reusable
def standardize_sku(c: Column | str) -> Column:
    """Trim and drop one trailing `.0` left by spreadsheet numbers."""
    return F.regexp_replace(clean_text(c), r"\.0\z", "")


BATCH_SEPARATORS = r"(?U)[\x{4E00}-\x{9FFF}\s,，;；/、]+"


@reusable
def batch_tokens(c: Column | str) -> Column:
    """Batch id tokens of a cell, in order; empty pieces dropped."""
    parts = F.split(F.coalesce(_col(c).cast("string"), F.lit("")), BATCH_SEPARATORS)
    return F.filter(parts, lambda x: x != "")


def _alias_map() -> Column:
    return _sql_map(rules.state_aliases().items())


@reusable
def normalize_state(c: Column | str) -> Column:
    """Free-form US state text -> two-letter code.

    Alias lookup on the upper-cased text without dots, then on the text itself; an
    unknown value of exactly two letters (any script) passes unchanged; else empty.
    """
    t = clean_text(c)
    key = clean_text(F.replace(F.upper(t), F.lit("."), F.lit("")))
    m = _alias_map()
    return (F.when(t == "", F.lit(""))
            .otherwise(F.coalesce(F.try_element_at(m, key), F.try_element_at(m, t),
                                  F.when(t.rlike(r"^\p{L}{2}$"), t), F.lit(""))))


@reusable
def canonical_platform(c: Column | str) -> Column:
    """Amazon / TikTok / Temu in any case or spacing; other names only trimmed."""
    t = clean_text(c)
    k = F.lower(F.replace(t, F.lit(" "), F.lit("")))
    return (F.when(k == "amazon", "Amazon").when(k == "tiktok", "TikTok").when(k == "temu", "Temu")
            .otherwise(t))


@reusable
def title_words(c: Column | str) -> Column:
    """Words split at whitespace, each capitalized, joined by one space."""
    t = clean_text(F.regexp_replace(clean_text(c), r"(?U)\s+", " "))
    return F.initcap(t)


@reusable
def title_case_flavor(c: Column | str) -> Column:
    return title_words(F.replace(clean_text(c), F.lit("_"), F.lit(" ")))


@reusable
def product_title(flavor: Column | str, pack_size: Column | str, master_sku: Column | str) -> Column:
    """Display title `<Flavor Words> <pack>`, or `Unmapped SKU` when it cannot be named."""
    flavor_raw = clean_text(flavor)
    pack = clean_text(pack_size)
    master = clean_text(master_sku)
    title = clean_text(F.regexp_replace(F.concat_ws(" ", title_case_flavor(flavor_raw), pack), r"(?U)\s+", " "))
    missing = ((master == "") | F.lower(master).isin(*rules.PLACEHOLDER_MASTER) | (flavor_raw == "")
               | (pack == "") | (F.lower(title) == "other"))
    return F.when(missing, F.lit(rules.UNMAPPED_LABEL)).otherwise(title)


@reusable
def bucket_unmapped(c: Column | str) -> Column:
    """Null, blank or a placeholder value (any case) -> `Unmapped SKU`; else unchanged."""
    x = _col(c)
    t = F.lower(clean_text(x))
    return F.when(x.isNull() | (t == "") | t.isin(*rules.PLACEHOLDER_DIMENSION),
                  F.lit(rules.UNMAPPED_LABEL)).otherwise(x)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)


def progress(ratio_col: Column | str) -> Column:
    """A ratio clamped to [0, 1]; a null ratio shows no progress."""
    return F.greatest(F.lit(0.0), F.least(F.coalesce(_col(ratio_col), F.lit(0.0)), F.lit(1.0)))


@reusable
def settlement_status_of(file_col: Column | str) -> Column:
    """`Unsettled` when the file name says so, else `Settled`."""
    name = F.lower(F.coalesce(_col(file_col), F.lit("")))
    hit = F.lit(False)
    for p in rules.UNSETTLED_PATTERNS:
        hit = hit | name.contains(p)
    return F.when(hit, "Unsettled").otherwise("Settled")


@reusable
def file_name(path_col: Column | str) -> Column:
    """The part of a path after the last `/`."""
    return F.regexp_extract(_col(path_col), r"([^/]*)$", 1)

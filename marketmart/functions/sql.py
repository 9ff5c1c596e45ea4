"""The cleaning rules as SQL functions, for analysts who work in SQL.

`register(spark)` adds them to the session as temporary functions. Each gives what the function of the
same name in `functions.cleaning` gives. Spark puts their expressions into the query that calls them, so
no Python runs per row:

    SELECT normalize_state(ship_state) AS state, sum(parse_money(total)) FROM orders GROUP BY 1
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketmart import rules
from marketmart.functions import cleaning

# Signature and body, in an order in which each uses only those before it.
FUNCTIONS = {
    "clean_text(x STRING) RETURNS STRING": "btrim(coalesce(x, ''), cleaning_rules().whitespace)",
    "parse_plain_number(x STRING) RETURNS DECIMAL(28, 6)":
        r"if(clean_text(x) RLIKE r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$', try_cast(clean_text(x) AS DECIMAL(28, 6)), NULL)",
    "parse_money(x STRING) RETURNS DECIMAL(28, 6)": "coalesce(parse_plain_number(translate(x, '(,$¥￥)', '-')), 0)",
    "parse_number(x STRING, fallback DECIMAL(28, 6) DEFAULT 1) RETURNS DECIMAL(28, 6)": "coalesce(parse_plain_number(x), fallback)",
    "zero_small(x DECIMAL(28, 6)) RETURNS DECIMAL(28, 6)": "if(abs(x) >= cleaning_rules().threshold, x, 0)",
    # year, month, day, hour, minute, second, and AM, PM or 24 for the clock
    "timestamp_fields(x STRING) RETURNS ARRAY<STRING>": r"""split(CASE
        WHEN x RLIKE r'^[A-Za-z]{3} +\d{1,2}, *\d{4} +\d{1,2}:\d{1,2}:\d{1,2} *[AaPp][Mm] +[A-Za-z]{1,6}$'
        THEN regexp_replace(x, r'^(\w+) +(\d+), *(\d+) +(\d+):(\d+):(\d+) *(..) +\w+$', '$3 $1 $2 $4 $5 $6 $7')
        WHEN x RLIKE r'^\d{1,2}/\d{1,2}/\d{4} +\d{1,2}:\d{1,2}:\d{1,2} *[AaPp][Mm]$'
        THEN regexp_replace(x, r'^(\d+)/(\d+)/(\d+) +(\d+):(\d+):(\d+) *(..)$', '$3 $1 $2 $4 $5 $6 $7')
        WHEN x RLIKE r'^\d{4}-\d{1,2}-\d{1,2} +\d{1,2}:\d{1,2}:\d{1,2}$'
        THEN regexp_replace(x, r'^(\d+)-(\d+)-(\d+) +(\d+):(\d+):(\d+)$', '$1 $2 $3 $4 $5 $6 24')
        WHEN x RLIKE r'^\d{4}/\d{1,2}/\d{1,2} +\d{1,2}:\d{1,2}$'
        THEN regexp_replace(x, r'^(\d+)/(\d+)/(\d+) +(\d+):(\d+)$', '$1 $2 $3 $4 $5 0 24') END, ' ')""",
    "month_number(x STRING) RETURNS STRING":
        "coalesce(CAST(nullif(array_position(split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), lower(x)), 0) AS STRING), x)",
    "hour_of_day(x STRING, clock STRING) RETURNS STRING": """CASE WHEN clock = '24' THEN x
        WHEN CAST(x AS INT) BETWEEN 1 AND 12 THEN CAST(CAST(x AS INT) % 12 + if(upper(clock) = 'PM', 12, 0) AS STRING) END""",
    "timestamp_of(f ARRAY<STRING>) RETURNS TIMESTAMP_NTZ": """try_cast(
        f[0] || '-' || lpad(month_number(f[1]), 2, '0') || '-' || lpad(f[2], 2, '0') || ' '
        || lpad(hour_of_day(f[3], f[6]), 2, '0') || ':' || lpad(f[4], 2, '0') || ':' || lpad(f[5], 2, '0') AS TIMESTAMP_NTZ)""",
    "parse_timestamp(x STRING) RETURNS TIMESTAMP_NTZ": "timestamp_of(timestamp_fields(clean_text(x)))",
    "month_key(x TIMESTAMP_NTZ) RETURNS STRING": "date_format(x, 'yyyy-MM')",
    "clean_sku(x STRING) RETURNS STRING": r"clean_text(regexp_replace(clean_text(x), r'(?i)-FB[MA]\z', ''))",
    "standardize_sku(x STRING) RETURNS STRING": r"regexp_replace(clean_text(x), r'\.0\z', '')",
    "batch_tokens(x STRING) RETURNS ARRAY<STRING>": "array_remove(split(coalesce(x, ''), cleaning_rules().separators), '')",
    "normalize_state(x STRING) RETURNS STRING": r"""coalesce(
        try_element_at(cleaning_rules().states, clean_text(replace(upper(clean_text(x)), '.', ''))),
        try_element_at(cleaning_rules().states, clean_text(x)),
        if(clean_text(x) RLIKE r'^\p{L}{2}$', clean_text(x), ''))""",
    "canonical_platform(x STRING) RETURNS STRING": """CASE lower(replace(clean_text(x), ' ', ''))
        WHEN 'amazon' THEN 'Amazon' WHEN 'tiktok' THEN 'TikTok' WHEN 'temu' THEN 'Temu' ELSE clean_text(x) END""",
    "title_words(x STRING) RETURNS STRING": r"initcap(clean_text(regexp_replace(clean_text(x), r'(?U)\s+', ' ')))",
    "named_product(flavor STRING, pack STRING) RETURNS STRING":
        r"clean_text(regexp_replace(title_words(replace(clean_text(flavor), '_', ' ')) || ' ' || clean_text(pack), r'(?U)\s+', ' '))",
    "product_title(flavor STRING, pack STRING, master_sku STRING) RETURNS STRING": """if(
        '' IN (clean_text(flavor), clean_text(pack), clean_text(master_sku)) OR lower(named_product(flavor, pack)) = 'other'
        OR array_contains(cleaning_rules().no_master, lower(clean_text(master_sku))), cleaning_rules().unmapped, named_product(flavor, pack))""",
    "bucket_unmapped(x STRING) RETURNS STRING": """if(clean_text(x) = '' OR array_contains(cleaning_rules().no_dimension, lower(clean_text(x))),
        cleaning_rules().unmapped, x)""",
    "ratio(numerator DOUBLE, denominator DOUBLE) RETURNS DOUBLE": "numerator / nullif(denominator, 0)",
    "progress(x DOUBLE) RETURNS DOUBLE": "greatest(0, least(coalesce(x, 0), 1))",
}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _array(values) -> str:
    return f"array({', '.join(map(_text, values))})"


def _rules() -> str:
    """The values that the functions share with `functions.cleaning`, as one constant struct."""
    states = rules.state_aliases()
    values = {
        "whitespace": _text(cleaning.WHITESPACE),
        "separators": _text(cleaning.BATCH_SEPARATORS),
        "threshold": f"CAST({_text(str(rules.ZERO_THRESHOLD))} AS DECIMAL(28, 6))",
        "states": f"map_from_arrays({_array(states)}, {_array(states.values())})",
        "no_master": _array(rules.PLACEHOLDER_MASTER),
        "no_dimension": _array(rules.PLACEHOLDER_DIMENSION),
        "unmapped": _text(rules.UNMAPPED_LABEL),
    }
    return f"named_struct({', '.join(f'{_text(name)}, {value}' for name, value in values.items())})"


def register(spark: SparkSession) -> None:
    """Add all functions to the session; those registered before are replaced."""
    kinds = ("STRUCT<whitespace: STRING, separators: STRING, threshold: DECIMAL(28, 6), states: MAP<STRING, STRING>, "
             "no_master: ARRAY<STRING>, no_dimension: ARRAY<STRING>, unmapped: STRING>")
    for signature, body in {f"cleaning_rules() RETURNS {kinds}": _rules(), **FUNCTIONS}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")

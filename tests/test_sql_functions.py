"""The cleaning rules in SQL give what their Python forms give."""

import pytest
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.functions import sql

# made-up cells as exports may hold them, broken ones included
CELLS = [
    None, "", " ", "　x ", "12", " 12.50 ", "-.5", "+3.", "1e3", "(1,234.5)", "$1,200", "￥8", "¥-8", "--8", "0.009", "abc", "1.0", "7.0.0", "9" * 30,
    "Jun 3, 2026 1:02:03 PM PDT", "Jun 3, 2026 1:02:03 PM", "Foo 3, 2026 1:02:03 PM PDT", "Dec 31,2025 12:00:00 am PST", "2/29/2026 1:00:00 AM", "2/28/2026 13:00:00 AM",
    "2/28/2026 12:05:09 pm", "2026-1-5 3:4:5", "2026-01-05 23:59:60", "2026/1/5 3:04", "2026/13/5 3:04", "2026-01-05", "ab-fbm", "AB-FBA ", "AB-FBA-FBM", "-fba", "x.0 ",
    "B1,B2;B3 /B4、B5", "批次B1和B2", "，；", "ca", "Calif.", "california", "N.Y.", "new york", "加利福尼亚", "加州", "Zz", "Zzz", "é1", "ÉÉ", "tik tok", "TEMU", " Amazon ", "eBay ",
    "nan", "None", "Unknown", "other", "OTHER ", "unmatched", "sea_salt  caramel", "it's\\", "two\nlines", "o'neil-smith",
]
TEXT_FUNCTIONS = ["clean_text", "parse_money", "parse_number", "parse_timestamp", "clean_sku", "standardize_sku", "batch_tokens", "normalize_state",
                  "canonical_platform", "title_words", "bucket_unmapped"]


@pytest.fixture(scope="module")
def cells(spark):
    sql.register(spark)
    return spark.createDataFrame([(c,) for c in CELLS], "x string").coalesce(1)


def test_text_functions_equal_their_python_forms(cells):
    both = cells.select("x", *[F.struct(F.expr(f"{name}(x)").alias("sql"), getattr(C, name)("x").alias("python")).alias(name) for name in TEXT_FUNCTIONS])
    assert [(r.x, name, r[name].sql) for r in both.collect() for name in TEXT_FUNCTIONS if r[name].sql != r[name].python] == []
    for name in TEXT_FUNCTIONS:
        made, wanted = both.schema[name].dataType
        assert made.dataType.simpleString() == wanted.dataType.simpleString()


def test_functions_of_values_equal_their_python_forms(cells):
    typed = cells.select(C.parse_plain_number("x").alias("n"), C.parse_timestamp("x").alias("t"))
    both = typed.selectExpr("*", "zero_small(n) z", "month_key(t) m", "progress(n) p", "ratio(n, n - 12) r", "parse_number('?', 5) f").select(
        "z", C.zero_small("n"), "m", C.month_key("t"), "p", C.progress(F.col("n").cast("double")), "r", C.ratio("n", F.col("n") - 12), "f", F.lit(5))
    for row in both.collect():
        assert row[0::2] == row[1::2]


def test_product_titles_equal_their_python_form(cells):
    few = cells.filter("x is null or x in ('', ' ', 'nan', 'other', 'OTHER ', 'Unknown', 'sea_salt  caramel', '12')")
    every = few.selectExpr("x flavor").join(few.selectExpr("x pack")).join(few.selectExpr("x master"))
    both = every.select(F.expr("product_title(flavor, pack, master)").alias("sql"), C.product_title("flavor", "pack", "master").alias("python"))
    assert both.count() == 9 ** 3 and both.filter("sql is distinct from python").count() == 0


def test_functions_stay_native(cells):
    plan = cells.selectExpr("parse_money(x)", "normalize_state(x)", "parse_timestamp(x)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Join" not in plan and "Subquery" not in plan

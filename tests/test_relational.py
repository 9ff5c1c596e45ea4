"""Order-aware helpers: first-wins, bucketed fill-down and group aggregates."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketmart.operators.relational import broadcast_if_small, fill_down, first_non_blank, join_unique, keep_first, top_n


def test_fill_down_across_buckets(spark):
    rows = [("f1", 1, "A"), ("f1", 2, None), ("f1", 3, ""), ("f1", 4, None), ("f1", 5, "B"), ("f1", 6, None),
            ("f1", 9, None), ("f2", 1, None), ("f2", 2, "C"), ("f2", 7, None)]
    df = spark.createDataFrame(rows, "f string, n long, v string")
    value = F.when(F.trim("v") != "", F.col("v"))
    for bucket in (2, 3, 1000):
        got = {(r.f, r.n): r.out for r in fill_down(df, value, "out", ["f"], "n", bucket_rows=bucket).collect()}
        assert got == {("f1", 1): "A", ("f1", 2): "A", ("f1", 3): "A", ("f1", 4): "A", ("f1", 5): "B",
                       ("f1", 6): "B", ("f1", 9): "B", ("f2", 1): None, ("f2", 2): "C", ("f2", 7): "C"}


def test_keep_first_is_deterministic(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x"), ("j", 5, "x")],
                               "k string, n long, v string")
    for parts in (1, 3):
        got = sorted(tuple(r) for r in keep_first(df.repartition(parts), ["k"], ["n"]).collect())
        assert got == [("j", 5, "x"), ("k", 1, "a")]


def test_first_non_blank_and_join_unique(spark):
    df = spark.createDataFrame([("o", 1, " ", "Unsettled"), ("o", 2, "nan", "Settled"), ("o", 3, "TX", None),
                                ("o", 4, "CA", "Settled"), ("p", 1, None, "null")], "k string, n long, s string, t string")
    got = {r.k: (r.s, r.t) for r in df.groupBy("k").agg(first_non_blank("s", F.struct("n")).alias("s"),
                                                        join_unique("t", "/").alias("t")).collect()}
    assert got == {"o": ("TX", "Settled/Unsettled"), "p": ("", "")}


def test_top_n_ties_by_key(spark):
    df = spark.createDataFrame([("a", "x", 5.0), ("a", "y", 5.0), ("a", "z", 1.0), ("b", "x", 2.0)],
                               "p string, k string, v double")
    got = [tuple(r) for r in top_n(df, ["p"], [F.col("v").desc(), F.col("k")], 2).orderBy("p", "rank").collect()]
    assert got == [("a", "x", 5.0, 1), ("a", "y", 5.0, 2), ("b", "x", 2.0, 1)]


def test_wide_rows_are_not_broadcast(spark):
    def planned(rows, **limit):
        small = broadcast_if_small(spark.createDataFrame(rows, "`a.b` long, v string, w array<string>"), **limit)
        return "strategy=broadcast" in small._jdf.queryExecution().analyzed().toString()

    narrow, wide = [(i, None, ["x"]) for i in range(100)], [(i, "x" * 5000, None) for i in range(100)]
    assert planned(narrow, max_bytes=100_000) and not planned(wide, max_bytes=100_000)
    assert planned(wide) and planned([])

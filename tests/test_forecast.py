"""Demand forecasts against a plain version of their rules, on small made-up sales."""

from __future__ import annotations

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from marketmart.operators import forecast
from marketmart.plans import queries

SCHEMA = "analysis_erp_sku string, month string, analysis_quantity double"


def month(i: int) -> str:
    return f"{2025 + i // 12}-{i % 12 + 1:02d}"


def mean(past: list[float], weight: float) -> float:
    while past and not past[0]:
        past = past[1:]
    shares = [weight ** (len(past) - 1 - i) for i in range(len(past))]
    return max(0.0, sum(s * x for s, x in zip(shares, past)) / sum(shares)) if past else 0.0


def best(series: list[list[float]], months: int) -> float:
    def error(weight):
        return sum((x - mean(s[:cut], weight)) ** 2 for s in series for cut in range(1, months) for x in s[cut:min(cut + 3, months)])
    return min(forecast.WEIGHTS, key=error)


def sales(seed: int = 3) -> list[tuple]:
    chance = random.Random(seed)
    rows = [(sku, month(i), float(chance.randrange(-2, 12))) for sku in ("1", "1 ", "a") for i in range(10, 24) if chance.random() < 0.8]
    return rows + [("1", month(10), 1.0), ("late", month(22), 5.0), ("a", month(23), None), ("", month(30), 9.0), (None, month(30), 9.0), ("a", None, 9.0)]


def test_forecast_equals_the_plain_version(spark):
    rows, want = sales(), {}
    kept = [r for r in rows if r[0] and r[1]]
    series = {sku: [sum(q or 0 for s, m, q in kept if s == sku and m == month(i)) for i in range(10, 24)] for sku in {r[0] for r in kept}}
    test_weight, weight = best(list(series.values()), 11), best(list(series.values()), 14)
    for sku, units in series.items():
        for i in range(3):
            want[sku, month(21 + i)] = (True, units[11 + i], pytest.approx(mean(units[:11], test_weight)))
            want[sku, month(24 + i)] = (False, None, pytest.approx(mean(units, weight)))
    got = forecast.demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and {(r.erp_sku, r.month): (r.is_test, r.units, r.forecast) for r in got} == want


def test_quantities_of_the_test_months_change_no_test_forecast(spark):
    table = spark.createDataFrame(sales(), SCHEMA)
    changed = table.withColumn("analysis_quantity", F.when(F.col("month") >= month(21), 1000.0).otherwise(F.col("analysis_quantity")))
    before, after = ({(r.erp_sku, r.month): r.forecast for r in forecast.demand_forecast(t).filter("is_test").collect()} for t in (table, changed))
    assert before == after


@pytest.mark.parametrize("rows, count", [([], 0), ([("a", "2026-01", 4.0)], 6), ([("a", "2026-01", 4.0), ("b", "2026-02", 2.0)], 12)])
def test_short_histories(spark, rows, count):
    got = forecast.demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == count and all(r.forecast == 0 for r in got if r.is_test)
    assert sum(r.units for r in got if r.is_test) == sum(r[2] for r in rows)


def test_weights_of_many_long_histories_are_compared_quickly(spark):
    series = spark.range(1000).select(F.transform(F.sequence(F.lit(1), F.lit(600)), lambda i: (i % 2 * 10).cast("double")).alias("units"))
    start = time.monotonic()
    assert forecast.best_weight(series, 600, 3) == 0.9
    assert time.monotonic() - start < 30


def test_forecasts_beat_the_last_month(spark, small):
    rows = queries.demand_forecast(spark, small).filter("is_test").collect()
    start = min(r.month for r in rows)
    table = queries.mart(spark, small)["product_expanded"]
    last = table.filter(F.col("month") < start).agg(F.max("month")).first()[0]
    sold = dict(table.filter(F.col("month") == last).groupBy("analysis_erp_sku").agg(F.sum("analysis_quantity")).collect())
    error = lambda guess: math.sqrt(sum((r.units - guess(r)) ** 2 for r in rows) / len(rows))
    assert error(lambda r: r.forecast) <= error(lambda r: sold.get(r.erp_sku, 0.0))

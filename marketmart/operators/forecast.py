"""Demand of the coming months for each SKU, with a test on the latest months."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.operators.relational import materialize

# What a month's units weigh compared with those of the month after it. With 0 only the last month counts.
WEIGHTS = (0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9)


def weighted_mean(past: Column, weight: float) -> Column:
    """Mean of monthly units since the first month with any, where older months weigh less; never below 0."""
    start = F.struct(F.lit(0.0).alias("units"), F.lit(0.0).alias("months"))

    def add(sums: Column, units: Column) -> Column:
        counts = ((sums["months"] > 0) | (units != 0)).cast("double")
        return F.struct((sums["units"] * weight + units).alias("units"), (sums["months"] * weight + counts).alias("months"))

    mean = F.aggregate(past, start, add, lambda s: F.when(s["months"] > 0, s["units"] / s["months"]).otherwise(0.0))
    return F.greatest(mean, F.lit(0.0))


def squared_errors(units: np.ndarray, ahead: int) -> list[float]:
    """For each weight, the squared errors of forecasting up to `ahead` months after each month but the last.

    units: a row for each SKU and a column for each month. The sums behind each mean are carried from month to month.
    """
    skus, months = units.shape
    errors = []
    for weight in WEIGHTS:
        total, counted, error = np.zeros(skus), np.zeros(skus), 0.0
        for month in range(months - 1):
            sold = units[:, month]
            total, counted = total * weight + sold, counted * weight + ((counted > 0) | (sold != 0))
            guess = np.maximum(np.divide(total, counted, out=np.zeros(skus), where=counted > 0), 0.0)
            error += float(np.square(units[:, month + 1:month + 1 + ahead] - guess[:, None]).sum())
        errors.append(error)
    return errors


def best_weight(series: DataFrame, months: int, ahead: int) -> float:
    """The weight that would have forecast the first `months` months best, each from the months before it.

    Squared errors are summed over all SKUs, up to `ahead` months after each month; of equal weights the
    smallest wins. series: units, an array with one number for each month.
    """
    if months < 2:
        return WEIGHTS[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_pydict({"errors": [squared_errors(units[:, :months], ahead)]},
                                                 pa.schema([("errors", pa.list_(pa.float64()))]))

    errors = series.select("units").mapInArrow(run, "errors array<double>")
    sums = errors.agg(*[F.sum(F.get("errors", F.lit(i))) for i in range(len(WEIGHTS))]).first()
    return min(zip(sums, WEIGHTS))[1]


def demand_forecast(product_expanded: DataFrame, ahead: int = 3) -> DataFrame:
    """Units of each ERP SKU in the `ahead` latest months and as many after them, with a forecast for each.

    Bundles count as their components. The latest months are a test: their forecasts use earlier months only,
    and `units` tells what was sold. For the months to come `units` is null. Each forecast is a mean of past
    months in which older ones weigh less; how much less is what would have forecast the past best. A SKU
    without earlier units is forecast as 0. Rows without a SKU or month are left out.
    """
    sold = (product_expanded.filter("analysis_erp_sku <> '' and month is not null")
            .groupBy(F.col("analysis_erp_sku").alias("erp_sku"), F.to_date(F.concat("month", F.lit("-01"))).alias("start"))
            .agg(F.sum(F.col("analysis_quantity").cast("decimal(28,6)")).cast("double").alias("units")))
    sold = materialize(sold)
    first, last, months = sold.agg(F.min("start"), F.max("start"),
                                   (F.months_between(F.max("start"), F.min("start")) + 1).cast("int")).first()
    months = months or 0
    by_month = F.map_from_entries(F.collect_list(F.struct("start", F.coalesce("units", F.lit(0.0)).alias("units"))))
    calendar = F.transform(F.sequence(F.lit(1 - ahead), F.lit(months)), lambda i: F.add_months(F.lit(first).cast("date"), i - 1))
    # The calendar starts `ahead` months early, so that a short history still has all test months.
    series = materialize(sold.groupBy("erp_sku").agg(by_month.alias("sold")).select(
        "erp_sku", F.transform(calendar, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))).alias("units")))
    test = weighted_mean(F.slice("units", F.lit(1), F.lit(months)), best_weight(series, months, ahead))
    coming = weighted_mean(F.col("units"), best_weight(series, months + ahead, ahead))
    step = F.explode(F.sequence(F.lit(1), F.lit(2 * ahead))).alias("step")
    is_test = F.col("step") <= ahead
    forecasts = series.select("erp_sku", "units", test.alias("test"), coming.alias("coming"))
    return forecasts.select("*", step).select(
        "erp_sku", F.date_format(F.add_months(F.lit(last).cast("date"), F.col("step") - ahead), "yyyy-MM").alias("month"),
        is_test.alias("is_test"), F.when(is_test, F.get("units", F.col("step") + (months - 1))).alias("units"),
        F.when(is_test, F.col("test")).otherwise(F.col("coming")).alias("forecast"))

"""Build small landed tables in the declared raw layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.schemas import RAW


def raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A landed table `name` from dicts; columns not given are null."""
    schema = RAW[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class FakeLanded:
    """Stands in for `Landed`: tables given as DataFrames, others empty with their schema."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], folder: str = "memory"):
        self.spark = spark
        self.tables = tables
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = self.spark.createDataFrame([], RAW[name])
        return self.tables[name]

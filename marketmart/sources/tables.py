"""Read the landed Parquet tables of one folder.

Each table is `<folder>/<name>.parquet` (a file or a directory of files). A table
that is absent reads as an empty DataFrame with its declared schema, so optional
dimensions behave like empty ones and every job keeps its output schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.schemas import RAW


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table, or an empty frame with its declared schema when absent."""
    schema = RAW.get(name)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    # Columns a file lacks read as null, so every job sees the declared layout.
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Landed:
    """The landed tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

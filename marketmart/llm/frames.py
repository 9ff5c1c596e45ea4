"""Small helpers shared by the text operators: column-adding Arrow maps, free names, hashing folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 8 << 20


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE_BYTES, so that a batch of long texts needs little memory at once."""
    step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def add_struct(df: DataFrame, source: str, into: str, fields: T.StructType,
               make: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """Add the struct column `into`, computed in Arrow batches from the column `source`.

    `make()` runs once per task and returns a function from a list of values to one array per field.
    A column that already has the name `into` is replaced; all other columns pass through.
    """
    kept = df.drop(into)
    schema = T.StructType([*kept.schema.fields, T.StructField(into, fields)])
    at = kept.columns.index(source)
    arrow = to_arrow_schema(fields)

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch):
                made = pa.StructArray.from_arrays(
                    [a.cast(f.type) for a, f in zip(work(part.column(at).to_pylist()), arrow)], fields=list(arrow))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, into])

    return kept.mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of the key as text, modulo `folds`; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))

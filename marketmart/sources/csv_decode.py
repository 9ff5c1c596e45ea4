"""Decode CSV exports from their bytes, large files in many tasks.

Exports come in UTF-8 (with or without byte order mark), GB18030 or Latin-1, and quoted cells may hold
commas, doubled quotes and line breaks. In all these encodings the bytes of a quote and of a line break
stand for nothing else, so a file can be cut at any line break before it is decoded:

1. `folder_chunks` (Spark's splittable text source) or `table_chunks` (contents in a table) give chunks of
   whole lines, each with its number of quotes and of line breaks outside and inside quotes.
2. Whether a chunk starts inside a quoted cell, and with which row, follows from the chunks before it. The
   first encoding that decodes every chunk is the file's.
3. What a chunk holds of a row begun earlier goes to the chunk where that row begins. Each then is parsed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators.relational import materialize

ENCODINGS = ("utf-8", "gb18030", "latin-1")
DECODED = "file_path string, row_no long, cells array<string>, encoding string"
CHUNKS = "file_path string, block long, part int, odd int, ends_outside long, ends_inside long, utf8 boolean, gb18030 boolean, data binary"
PIECES = "file_path string, owner struct<block:long,part:int>, block long, part int, row_no long, encoding string, data binary"
CHUNK_BYTES = 8 << 20
BATCH_ROWS = 20_000
BOM = "﻿"


def _row_ends(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the line breaks of `data`, and whether an odd number of quotes stands before each."""
    b = np.frombuffer(data, np.uint8)
    odd = np.bitwise_xor.accumulate((b == 34).view(np.uint8)) if len(b) else b
    ends = b == 10
    ends[:-1] |= (b[:-1] == 13) & (b[1:] != 10)
    places = np.flatnonzero(ends)
    return places, odd[places].astype(bool)


def _decodes(data: bytes, encoding: str) -> bool:
    try:
        data.decode(encoding)
        return True
    except UnicodeDecodeError:
        return False


def _chunk_batch(path: str, block: int, part: int, data: bytes) -> pa.RecordBatch:
    _, inside = _row_ends(data)
    row = (path, block, part, data.count(b'"') % 2, int((~inside).sum()), int(inside.sum()),
           _decodes(data, "utf-8"), _decodes(data, "gb18030"), data)
    types = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)


def table_chunks(files: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of about `size` bytes of the files in a table (file_path, content)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c for c in batch.columns)):
                data, start, part = content.as_py() or b"", 0, 0
                while start < len(data) or part == 0:
                    end = data.find(b"\n", start + size - 1) + 1 or len(data)
                    yield _chunk_batch(path.as_py(), 0, part, data[start:end])
                    start, part = max(end, 1), part + 1

    return files.select("file_path", "content").mapInArrow(cut, CHUNKS)


def folder_chunks(spark: SparkSession, folder: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of about `size` bytes of every `.csv` file under `folder`, which many tasks read at once."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
             .option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("line")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, held, length = None, 0, [], 0
        for batch in batches:
            for path, block, line in zip(*(c.to_pylist() for c in batch.columns)):
                if held and ((path, block) != at or length >= size):
                    yield _chunk_batch(*at, part, b"\n".join([*held, b""]))
                    part, held, length = part + 1, [], 0
                if (path, block) != at:
                    at, part = (path, block), 0
                held.append(line)
                length += len(line) + 1
        if held:
            yield _chunk_batch(*at, part, b"\n".join([*held, b""]))

    return lines.mapInArrow(gather, CHUNKS)


def decode_chunks(chunks: DataFrame) -> DataFrame:
    """(file_path, row_no, cells, encoding) of every row of the chunks' files, row_no from 0.

    Empty cells are null. A quote within a cell that isn't quoted is text, but in a file of several chunks it
    misleads the search for the rows' ends; exports quote such cells.
    """
    chunks = materialize(chunks)
    before = "partition by file_path order by block, part rows between unbounded preceding and 1 preceding"
    places = chunks.drop("data").selectExpr(
        "*", f"coalesce(sum(odd) over ({before}), 0) % 2 = 1 as inside",
        "case when every(utf8) over (partition by file_path) then 'utf-8' when every(gb18030) over (partition by file_path) "
        "then 'gb18030' else 'latin-1' end as encoding")
    places = places.withColumn("ends", F.expr("if(inside, ends_inside, ends_outside)"))
    places = places.selectExpr(
        "file_path", "block", "part", "inside", "encoding", f"coalesce(sum(ends) over ({before}), 0) as row_no",
        f"last(if(inside and ends = 0, null, struct(block, part)), true) over ({before}) as earlier")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, data, cut = {"block": row["block"], "part": row["part"]}, row["data"], 0
                rest = row["row_no"]
                if row["inside"]:
                    ends, odd = _row_ends(data)
                    found = ends[odd]   # an odd number of quotes since the start closes the cell that was open
                    cut, rest = (int(found[0]) + 1, rest + 1) if len(found) else (len(data), rest)
                out = [(row["earlier"], data[:cut], None)] * bool(cut) + [(own, data[cut:], rest)] * (cut < len(data) or not cut)
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": row["file_path"], "owner": owner, "block": row["block"], "part": row["part"], "row_no": first,
                      "encoding": row["encoding"], "data": piece} for owner, piece, first in out], schema=pieces)

    pieces = pa.schema([("file_path", pa.string()), ("owner", pa.struct([("block", pa.int64()), ("part", pa.int32())])),
                        ("block", pa.int64()), ("part", pa.int32()), ("row_no", pa.int64()), ("encoding", pa.string()), ("data", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for path, row_no, encoding, data in zip(*(c.to_pylist() for c in batch.columns)):
                text = b"".join(data).decode(encoding)
                marked = row_no == 0 and text.startswith(BOM)
                rows, held = csv.reader(io.StringIO(text[marked:], newline="")), []
                for row in rows:
                    held.append([cell or None for cell in row])
                    if len(held) == BATCH_ROWS:
                        yield _rows_batch(path, row_no, held, encoding)
                        row_no, held = row_no + len(held), []
                yield _rows_batch(path, row_no, held, encoding)

    whole = (chunks.select("file_path", "block", "part", "data").join(places, ["file_path", "block", "part"])
             .mapInArrow(split, PIECES).groupBy("file_path", "owner")
             .agg(F.min("row_no").alias("row_no"), F.first("encoding").alias("encoding"),
                  F.sort_array(F.collect_list(F.struct("block", "part", "data")))["data"].alias("data")))
    return whole.select("file_path", "row_no", "encoding", "data").mapInArrow(parse, DECODED)


def _rows_batch(path: str, first: int, rows: list, encoding: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(rows), pa.string()), pa.array(range(first, first + len(rows)), pa.int64()),
         pa.array(rows, pa.list_(pa.string())), pa.array([encoding] * len(rows), pa.string())],
        names=["file_path", "row_no", "cells", "encoding"])


def decode_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, row_no, cells, encoding) of every row of the `.csv` files under `folder`."""
    return decode_chunks(folder_chunks(spark, folder))

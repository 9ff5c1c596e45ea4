"""CSV files decoded in chunks equal a whole read, in every encoding."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from marketmart.sources.csv_decode import decode_chunks, decode_csv_files, folder_chunks, table_chunks

TEXTS = {"utf-8-sig": "订单 é", "utf-8": "é 州", "gb18030": "订单号省", "latin-1": "café"}


def _csv(word: str, rows: int, line_end: str) -> str:
    """Made-up rows whose cells hold commas, doubled quotes, line breaks and nothing."""
    chance, out = random.Random(rows), io.StringIO(newline="")
    cells = [word, "", "a,b", 'said "no"', '"', "two\nlines", "\r\n\r\n", f"{word}\n\n\n{word}", "x" * 90]
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerows([chance.choice(cells) for _ in range(chance.randrange(1, 5))] for _ in range(rows))
    return out.getvalue()


def _whole(text: str) -> list[tuple]:
    return [(i, [c or None for c in row]) for i, row in enumerate(csv.reader(io.StringIO(text, newline="")))]


@pytest.mark.parametrize("size", [1, 40, 300, 1 << 20])
def test_chunks_equal_a_whole_read(spark, size):
    files = {f"{enc}{end!r}": (_csv(word, 60, end), enc) for enc, word in TEXTS.items() for end in ("\n", "\r\n")}
    files |= {"one": ("a", "utf-8"), "open": ('a,"b\nc', "utf-8")}
    table = spark.createDataFrame([(n, text.encode(enc)) for n, (text, enc) in files.items()] + [("empty", b""), ("null", None)],
                                  "file_path string, content binary")
    got: dict[str, list] = {}
    for r in decode_chunks(table_chunks(table, size)).collect():
        got.setdefault(r.file_path, []).append((r.row_no, r.cells))
        assert r.encoding == {"utf-8-sig": "utf-8"}.get(files[r.file_path][1], files[r.file_path][1])
    assert set(got) == set(files)
    for name, (text, _) in files.items():
        assert sorted(got[name]) == _whole(text), name


def test_files_of_a_folder_are_read_in_blocks(spark):
    folder = tempfile.mkdtemp(prefix="mm-csv-")
    text = _csv("订单", 4000, "\n")
    for name, data in {"大 a.csv": text.encode("gb18030"), "b.CSV": b"x,\n", "notes.txt": b"not a csv"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        chunks = folder_chunks(spark, folder, 5000)
        assert chunks.select("block").distinct().count() > 3
        got = decode_chunks(chunks).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.row_no, r.cells) for r in got if r.file_path.endswith("a.csv")) == _whole(text)
    assert [r.cells for r in decode_csv_files(spark, folder).filter("file_path like '%b.CSV'").collect()] == [["x", None]]

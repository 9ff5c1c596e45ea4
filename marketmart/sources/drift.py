"""Export columns that no header alias knows, and their cells, kept until an alias is added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import cleaning as C
from marketmart.operators.relational import materialize
from marketmart.session import work_dir
from marketmart.sources import landing as LD
from marketmart.sources.tables import Landed

KEYS = ["file_path", "sheet_key"]


def unknown_columns(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """(file_path, sheet_key, feed, position, header) of headers that equal no alias of their feed, in lower case."""
    named = names.select(*KEYS, "feed", "position", F.lower(C.clean_text("name")).alias("header")).filter("header <> ''")
    a = F.broadcast(aliases.select(F.col("feed").alias("of"), "alias", "contains"))
    known = (F.col("feed") == F.col("of")) & ((F.col("header") == F.col("alias")) | (F.col("contains") & F.col("header").contains(F.col("alias"))))
    return named.join(a, known, "left_anti")


def kept_cells(export_rows: DataFrame, headers: DataFrame, unknown: DataFrame) -> DataFrame:
    """(feed, file_path, sheet, row_no, cells) of data rows: their non-blank cells in unknown columns, as (header, cell)."""
    layout = unknown.groupBy(*KEYS).agg(F.collect_list(F.struct("position", "header")).alias("_unknown"))
    sheets = headers.select(*KEYS, "feed", (F.col("header_row_no") + F.col("header_rows")).alias("_first")).join(layout, KEYS)
    rows = (export_rows.withColumn("sheet_key", F.coalesce("sheet_no", F.lit(-1)).cast("long")).join(sheets, KEYS)
            .filter(F.col("row_no") >= F.col("_first")).withColumnRenamed("cells", "_cells"))
    found = F.transform("_unknown", lambda u: F.struct(u["header"].alias("header"), F.get("_cells", u["position"].cast("int")).alias("cell")))
    return (rows.select("feed", "file_path", "sheet", "row_no", F.filter(found, lambda c: C.clean_text(c["cell"]) != "").alias("cells"))
            .filter("size(cells) > 0"))


def fill_from_kept(kept: DataFrame, feed: str, field: str, alias: str) -> DataFrame:
    """Feed records of a field for rows delivered before `alias` was known, from their kept cells."""
    cell = F.filter("cells", lambda c: c["header"] == alias.strip().lower())
    return (kept.filter(F.col("feed") == feed).withColumn("_found", cell).filter("size(_found) > 0")
            .select("feed", "file_path", "sheet", "row_no", F.lit(field).alias("field"), F.col("_found")[0]["cell"].alias("value")))


def header_drift(headers: DataFrame, unknown: DataFrame, kept: DataFrame) -> DataFrame:
    """Unknown headers per role: how many of its sheets have them, the first and last file, and the cells filled."""
    of = headers.groupBy("feed").agg(F.count("*").alias("of_sheets"))
    filled = kept.select("feed", F.explode("cells.header").alias("header")).groupBy("feed", "header").agg(F.count("*").alias("filled"))
    sheets = (unknown.select("feed", "header", *KEYS).distinct().groupBy("feed", "header")
              .agg(F.count("*").alias("sheets"), F.min("file_path").alias("first_file"), F.max("file_path").alias("last_file")))
    return sheets.join(of, "feed").join(filled, ["feed", "header"], "left").select(
        F.col("feed").alias("role"), "header", "sheets", "of_sheets", "first_file", "last_file", F.coalesce("filled", F.lit(0)).alias("filled"))


def header_drift_of(spark: SparkSession, export_rows: DataFrame, path: str) -> DataFrame:
    """Report the unknown headers of export files and write their cells to a new folder, from which `fill_from_kept` reads."""
    headers = materialize(LD.detect_header(export_rows, LD.chosen_sheets(export_rows, LD.classify_files(export_rows))))
    unknown = materialize(unknown_columns(LD.header_names(export_rows, headers), LD.alias_table(spark)))
    kept_cells(export_rows, headers, unknown).write.partitionBy("feed").parquet(path)
    schema = "file_path string, sheet string, row_no long, cells array<struct<header:string,cell:string>>, feed string"
    return header_drift(headers, unknown, spark.read.schema(schema).parquet(path))


def header_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return header_drift_of(spark, Landed(spark, folder)["export_rows"], f"{work_dir(spark, 'drift')}/unknown_cells")

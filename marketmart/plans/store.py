"""Build, write, load and incrementally refresh the published sales mart.

Every build or refresh writes a new version of the mart and leaves the files of earlier ones alone:

* `<table>/version=<n>/` for the nine mart tables; `fact_product`, `fact_order` and `product_expanded`
  are partitioned by `month` below it;
* `_lines/version=<n>/origin=<feed:source_file>/`: every product line with its decimal money and position,
  so that a file's lines are replaced by naming another folder;
* `_files` and `_dimensions`: fingerprints of what the version was made from;
* `reports/unmatched_sku/version=<n>/`: the unmatched-SKU report as CSV;
* `_versions/version=<n>/`: the manifest, one small file that is written last. It names, for each part of
  each table, the version that wrote it. A refresh writes only the months and files it touches.

Readers take the newest manifest, so they see one whole version during a build or refresh, and a run that
stops half way leaves no trace in any of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketmart.functions import cleaning as C
from marketmart.operators import dimensions as D
from marketmart.operators import mart as M
from marketmart.operators.mart import MartInputs, MartOptions
from marketmart.operators.relational import materialize
from marketmart.schemas import DIMENSION_TABLES, FACT_PRODUCT, FEED_TABLES, MART_TABLES, ROW_COUNTS
from marketmart.session import compiled_methods, work_dir
from marketmart.sources.landing import IngestedLanded, file_rows, unreadable_files
from marketmart.sources.tables import Landed

LINES, FILES, DIMENSIONS = "_lines", "_files", "_dimensions"
VERSIONS = "_versions"
REPORT = "reports/unmatched_sku"
PART_COLUMN = {"fact_product": "month", "fact_order": "month", "product_expanded": "month", LINES: "origin"}
MANIFEST = "table_name string, part string, written string, version string"
FEED_OF = {"amazon_settlement": "amazon", "tiktok_orders": "tiktok"}


@dataclass(frozen=True)
class Version:
    """A version of a mart: for each table, its parts (months, origins or one None) and who wrote them."""

    number: str
    parts: dict[str, dict[str | None, str]]


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _manifests(spark: SparkSession, mart: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST).parquet(_path(mart, VERSIONS))
    except AnalysisException:
        return None


def versions(spark: SparkSession, mart: str) -> list[str]:
    """The numbers of all complete versions of a mart, oldest first."""
    manifests = _manifests(spark, mart)
    return [] if manifests is None else sorted(r.version for r in manifests.select("version").distinct().collect())


def version_of(spark: SparkSession, mart: str, number: str | None = None) -> Version | None:
    """A version of a mart, the newest unless a number is given; None when there is none."""
    known = versions(spark, mart)
    if not known or (number or known[-1]) not in known:
        return None
    parts: dict[str, dict[str | None, str]] = {}
    for r in _manifests(spark, mart).filter(F.col("version") == (number or known[-1])).collect():
        parts.setdefault(r.table_name, {})[r.part] = r.written
    return Version(number or known[-1], parts)


def _in_parts(column: str, parts: list[str | None]) -> Column:
    named = F.col(column).isin([p for p in parts if p is not None])
    return F.coalesce(named, F.lit(False)) | F.col(column).isNull() if None in parts else named


def _read(spark: SparkSession, mart: str, name: str, schema: StructType, parts: dict[str | None, str]) -> DataFrame:
    """The rows of a table's `parts`; an absent table reads as empty."""
    root, column = _path(mart, name), PART_COLUMN.get(name)
    writers: dict[str, list[str | None]] = {}
    for part, written in parts.items():
        writers.setdefault(written, []).append(part)
    if not writers:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(StructType([*schema.fields]).add("version", StringType())).option("basePath", root)
    rows = reader.parquet(*[f"{root}/version={n}" for n in sorted(writers)])
    if column:
        wanted = F.lit(False)
        for number, held in writers.items():
            wanted = wanted | ((F.col("version") == number) & _in_parts(column, held))
        rows = rows.filter(wanted)
    return rows.select(*schema.fieldNames())


def read_mart_table(spark: SparkSession, mart: str, name: str, version: Version | None = None) -> DataFrame:
    """A mart table of the newest version, or of `version`, with its declared schema; an absent one is empty."""
    version = version or version_of(spark, mart)
    return _read(spark, mart, name, MART_TABLES[name], version.parts.get(name, {}) if version else {})


class Draft:
    """A new version of a mart in the making. Nobody reads what it writes until `publish`."""

    def __init__(self, spark: SparkSession, mart: str, before: Version | None):
        self.spark, self.mart, self.before = spark, mart, before
        self.number = f"{int(before.number.split('-')[0]) + 1 if before else 1:08d}-{uuid.uuid4().hex[:8]}"
        self.parts = {name: dict(parts) for name, parts in before.parts.items()} if before else {}

    def write(self, name: str, rows: DataFrame, replaced: list[str | None] | None = None, gathered: bool = False) -> None:
        """Write rows of a table in place of its parts `replaced`, or of all its parts.

        Rows of a part are gathered first, in as many tasks as their size asks for, unless they come `gathered`
        from a table stored in the same parts.
        """
        column, path = PART_COLUMN.get(name), f"{_path(self.mart, name)}/version={self.number}"
        kept = {} if replaced is None else {p: n for p, n in self.parts.get(name, {}).items() if p not in set(replaced)}
        if column is None:
            rows.write.parquet(path)
            written = [None]
        else:
            (rows if gathered else rows.hint("rebalance", column)).write.partitionBy(column).parquet(path)
            written = [r[0] for r in self.spark.read.schema(f"{column} string").parquet(path).distinct().collect()]
        self.parts[name] = kept | dict.fromkeys(written, self.number)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return _read(self.spark, self.mart, name, schema or MART_TABLES[name], self.parts.get(name, {}))

    def publish(self) -> Version:
        """Write the unmatched-SKU report and then the manifest, which makes this the newest version."""
        if "unmatched_sku" in self.parts:
            self.read("unmatched_sku").write.option("header", True).csv(f"{_path(self.mart, REPORT)}/version={self.number}")
        rows = [(name, part, number) for name, parts in self.parts.items() for part, number in parts.items()]
        (self.spark.createDataFrame(rows, "table_name string, part string, written string").coalesce(1)
         .write.parquet(f"{_path(self.mart, VERSIONS)}/version={self.number}"))
        return Version(self.number, self.parts)


def row_counts(spark: SparkSession, mart: str, version: Version | None = None) -> DataFrame:
    """The number of rows of each mart table, read back from its files."""
    version = version or version_of(spark, mart)
    return spark.createDataFrame([(name, read_mart_table(spark, mart, name, version).count()) for name in MART_TABLES], ROW_COUNTS)


def write_mart(spark: SparkSession, tables: dict[str, DataFrame], mart: str) -> Version:
    """Write mart tables as a new version, in which no table of an earlier one remains."""
    draft = Draft(spark, mart, version_of(spark, mart))
    draft.parts = {}
    _write_tables(draft, tables)
    return draft.publish()


def _write_tables(draft: Draft, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        draft.write(name, df.select(*MART_TABLES[name].fieldNames()))


def _dimension_tables(m: MartInputs) -> dict[str, DataFrame]:
    L = m.landed
    return {
        "sku_master": m.master_dim,
        "platform_sku_mapping": D.conform(L["sku_mapping"], MART_TABLES["platform_sku_mapping"].fieldNames()),
        "bundle_mapping": D.conform(L["bundle_components"], MART_TABLES["bundle_mapping"].fieldNames()),
        "target_table": m.target_dim,
    }


def _source_notes(spark: SparkSession, m: MartInputs) -> DataFrame:
    L = m.landed
    return M.source_lineage(L["amazon_settlement"], L["tiktok_orders"], L["temu_settlement"], spark,
                            config_location=L.folder)


def _origin(feed: Column | str, source_file: Column | str) -> Column:
    return F.concat(feed, F.lit(":"), F.coalesce(source_file, F.lit("")))


def mart_tables_from_lines(m: MartInputs, lines: DataFrame, spark: SparkSession,
                           fact_product: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine mart tables derived from product lines that are stored (they are read several times).

    `fact_product` is the published copy of the lines, when that is stored already.
    """
    if fact_product is None:
        fact_product = M.publish(lines, FACT_PRODUCT)
    tables = {
        "fact_product": fact_product,
        "fact_order": M.fact_order(lines),
        "product_expanded": M.product_expanded(fact_product, m.bundle_dim, m.master_dim, m.options.bundle_money),
        **_dimension_tables(m),
        "unmatched_sku": M.unmatched_sku(fact_product),
        "source_notes": _source_notes(spark, m),
    }
    return {name: tables[name] for name in MART_TABLES}


def build_mart(spark: SparkSession, landed: Landed, mart: str, options: MartOptions | None = None,
               record: bool = True) -> Version:
    """Build every mart table from all landed exports and dimensions, as a new version.

    `record=False` skips the fingerprints of the landed files, which only `refresh_mart` needs. The product
    lines are computed once and written; all published tables are derived from that copy, those by product
    from its published form.
    """
    with compiled_methods(spark):
        return _build(spark, landed, mart, options, record)


def _build(spark: SparkSession, landed: Landed, mart: str, options: MartOptions | None, record: bool) -> Version:
    m = MartInputs(landed, options)
    draft = Draft(spark, mart, version_of(spark, mart))
    draft.parts = {}
    lines = m.lines.withColumn("origin", _origin(F.lower("platform"), "source_file"))
    draft.write(LINES, lines)
    stored = draft.read(LINES, lines.schema)
    draft.write("fact_product", M.publish(stored, FACT_PRODUCT))
    tables = mart_tables_from_lines(m, stored, spark, draft.read("fact_product"))
    draft.write("product_expanded", tables["product_expanded"], gathered=True)
    _write_tables(draft, {name: df for name, df in tables.items() if name not in ("fact_product", "product_expanded")})
    if record:
        draft.write(FILES, file_fingerprints(landed))
        draft.write(DIMENSIONS, dimension_fingerprints(landed))
    return draft.publish()


def load_mart(spark: SparkSession, landed: Landed, mart: str) -> dict[str, DataFrame]:
    """Every mart table of the newest version, read with its schema; the mart is built first when there is none.

    `unit_economics` is read from the landed tables when present (margin parsed, no default).
    """
    version = version_of(spark, mart) or build_mart(spark, landed, mart)
    out = {name: read_mart_table(spark, mart, name, version) for name in MART_TABLES}
    ue = landed["unit_economics"]
    out["unit_economics"] = ue.select("master_sku",
                                      C.parse_number("profit_margin", None).cast("double").alias("profit_margin"))
    return out


# ---------------------------------------------------------------------------
# Incremental refresh

def _fingerprints(landed: Landed, tables: tuple[str, ...], keys: list[str]) -> DataFrame:
    """Number of rows and checksum of the landed tables, per `keys`; changed content changes them."""
    parts = []
    for t in tables:
        df = landed[t]
        parts.append(df.select(F.lit(t).alias("table"), *keys, F.xxhash64(*df.columns).cast("decimal(38,0)").alias("hash"))
                     .groupBy("table", *keys).agg(F.count("*").alias("rows"), F.sum("hash").cast("string").alias("fingerprint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_fingerprints(landed: Landed) -> DataFrame:
    """(table, source_file, rows, fingerprint) of every landed feed file."""
    return _fingerprints(landed, FEED_TABLES, ["source_file"])


def dimension_fingerprints(landed: Landed) -> DataFrame:
    """(table, rows, fingerprint) of every dimension table that has rows."""
    return _fingerprints(landed, DIMENSION_TABLES, [])


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def refresh_mart(spark: SparkSession, landed: Landed, mart: str, options: MartOptions | None = None,
                 changed_files: DataFrame | None = None) -> Version:
    """Bring the mart up to date with the landed files, as a new version that equals a full build.

    The lines of new, changed and withdrawn files (by fingerprint per source_file) are replaced; a change in
    a Temu table replaces all Temu lines, since a row of the bridge can move money between any orders. The
    months and orders of old and new lines are then derived again from all lines. A change in a dimension, or
    a mart without fingerprints, rebuilds everything. With nothing new, the version stays.

    `changed_files` (table, source_file), when given, names the files that arrived instead of comparing
    fingerprints (a stream knows them); the stream's checkpoint then is the record of processed files.
    """
    with compiled_methods(spark):
        return _refresh(spark, landed, mart, options, changed_files)


def _refresh(spark: SparkSession, landed: Landed, mart: str, options: MartOptions | None, changed_files: DataFrame | None) -> Version:
    old = version_of(spark, mart)
    if old is None:
        return build_mart(spark, landed, mart, options, record=changed_files is None)
    draft = Draft(spark, mart, old)
    if changed_files is None:
        if FILES not in old.parts:
            return build_mart(spark, landed, mart, options)
        files, dimensions = materialize(file_fingerprints(landed)), materialize(dimension_fingerprints(landed))
        if not _differing(draft.read(DIMENSIONS, dimensions.schema), dimensions).isEmpty():
            return build_mart(spark, landed, mart, options)
        changed_files = _differing(draft.read(FILES, files.schema), files)
        draft.write(FILES, files)
    changed = changed_files.select("table", "source_file").distinct().collect()
    if not changed:
        return old

    m = MartInputs(landed, options)
    all_lines = m.lines.withColumn("origin", _origin(F.lower("platform"), "source_file"))
    replaced = {f"{FEED_OF[r.table]}:{r.source_file or ''}" for r in changed if r.table in FEED_OF}
    new = all_lines.filter((F.col("platform") != "Temu") & F.col("origin").isin(sorted(replaced)))
    if any(r.table not in FEED_OF for r in changed):
        replaced |= {origin for origin in old.parts.get(LINES, {}) if origin.startswith("temu:")}
        new = new.unionByName(all_lines.filter(F.col("platform") == "Temu"))
    key = ["platform", "order_id", "month"]
    gone = _read(spark, mart, LINES, all_lines.schema, {p: n for p, n in old.parts.get(LINES, {}).items() if p in replaced})
    draft.write(LINES, new, sorted(replaced))
    arrived = _read(spark, mart, LINES, all_lines.schema, {p: n for p, n in draft.parts[LINES].items() if n == draft.number})
    lines = draft.read(LINES, all_lines.schema)
    touched = materialize(gone.select(key).unionByName(arrived.select(key)).distinct())

    months = [r.month for r in touched.select("month").distinct().collect()]
    draft.write("fact_product", M.publish(lines.filter(_in_parts("month", months)), FACT_PRODUCT), months)
    rewritten = draft.read("fact_product").filter(_in_parts("month", months))
    draft.write("product_expanded", M.product_expanded(rewritten, m.bundle_dim, m.master_dim, m.options.bundle_money), months,
                gathered=True)

    # An order stands in the month of its first line, so it can leave a month that none of its lines left.
    orders = touched.select("platform", "order_id").distinct()
    recomputed = materialize(M.fact_order(lines.join(orders, ["platform", "order_id"], "left_semi")))
    before = draft.read("fact_order")
    order_months = [r.month for r in before.join(orders, ["platform", "order_id"], "left_semi").select("month")
                    .unionByName(recomputed.select("month")).distinct().collect()]
    unmoved = before.filter(_in_parts("month", order_months)).join(orders, ["platform", "order_id"], "left_anti")
    draft.write("fact_order", unmoved.unionByName(recomputed), order_months)

    draft.write("unmatched_sku", M.unmatched_sku(draft.read("fact_product")))
    draft.write("source_notes", _source_notes(spark, m))
    return draft.publish()


# ---------------------------------------------------------------------------
# Named jobs: each writes to a fresh folder under the session's checkpoint folder

def build_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    mart = work_dir(spark, "mart")
    return row_counts(spark, mart, build_mart(spark, Landed(spark, folder), mart))


def write_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    mart, m = work_dir(spark, "mart"), MartInputs(Landed(spark, folder))
    with compiled_methods(spark):
        return row_counts(spark, mart, write_mart(spark, mart_tables_from_lines(m, materialize(m.lines), spark), mart))


def load_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_mart(spark, Landed(spark, folder), work_dir(spark, "mart"))
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], ROW_COUNTS)


def build_mart_from_exports(spark: SparkSession, export_rows: DataFrame, mart: str, folder: str = "export files") -> Version:
    """Build the mart from the rows of export files, and list the files that were not read, with the reason.

    The list is a CSV report beside the mart (`reports/unread_files`).
    """
    version = build_mart(spark, IngestedLanded(spark, export_rows, folder), mart, record=False)
    unreadable_files(export_rows).write.option("header", True).csv(f"{_path(mart, 'reports/unread_files')}/version={version.number}")
    return version


def build_mart_from_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from decoded export rows; returns row counts per mart table."""
    mart = work_dir(spark, "mart-from-exports")
    return row_counts(spark, mart, build_mart_from_exports(spark, Landed(spark, folder)["export_rows"], mart, folder))


def mart_from_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from CSV files and workbooks as they were exported; returns its product lines."""
    mart = work_dir(spark, "mart-from-files")
    rows = materialize(file_rows(Landed(spark, folder)["export_files"]))
    return read_mart_table(spark, mart, "fact_product", build_mart_from_exports(spark, rows, mart, folder))

"""Reusable order-aware relational steps.

Exports have a meaningful row order (fill-down, first-wins, first non-blank).
Spark has none, so every table carries an explicit position, usually
`(source_file, row_no)`, and these helpers express the order-dependent rules
as aggregates or bounded windows over that position:

* aggregates (`keep_first`, `first_non_blank`, `join_unique`) use partial
  (map-side) aggregation, so a hot key is combined before the shuffle;
* `fill_down` splits each file into fixed-size row buckets and carries the
  last value across buckets, so one huge file never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart import rules
from marketmart.functions.cleaning import clean_text

# Rows per fill-down bucket: the largest window frame one task must hold.
FILL_DOWN_BUCKET_ROWS = 1 << 17

# Largest size in bytes that a dimension may have to be broadcast to every executor.
BROADCAST_MAX_BYTES = 128 << 20


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest `order`, ties broken by the remaining columns.

    Implemented as `min(struct(order..., rest...))` per key, so it is deterministic,
    independent of partitioning and partially aggregated before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_first")
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in order + rest]).select(*df.columns)


def fill_down(df: DataFrame, value: Column, out_col: str, partition_cols: Sequence[str], order_col: str,
              bucket_rows: int = FILL_DOWN_BUCKET_ROWS) -> DataFrame:
    """Add `out_col`: `value` when not null, else the last non-null `value` above it.

    "Above" means smaller `order_col` within the same `partition_cols`. Rows are cut
    into buckets of `bucket_rows` consecutive positions; a bounded window fills within
    a bucket and a small per-bucket table carries the last value into later buckets.
    Rows with nothing above them get null.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_rows)).cast("long")
    base = df.withColumn("_fill_val", value).withColumn("_fill_bucket", bucket)
    keys = [*partition_cols, "_fill_bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = base.withColumn("_fill_in", F.last("_fill_val", ignorenulls=True).over(in_bucket))
    per_bucket = (base.groupBy(*keys)
                  .agg(F.max_by("_fill_val", F.when(F.col("_fill_val").isNotNull(), F.col(order_col)))
                       .alias("_fill_last")))
    earlier = (Window.partitionBy(*[F.col(c) for c in partition_cols] or [F.lit(0)])
               .orderBy("_fill_bucket").rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, F.last("_fill_last", ignorenulls=True).over(earlier).alias("_fill_carry"))
    out = filled.join(carry, keys, "left")
    return (out.withColumn(out_col, F.coalesce("_fill_in", "_fill_carry"))
            .drop("_fill_val", "_fill_bucket", "_fill_in", "_fill_carry"))


def first_non_blank(value: Column | str, order: Column, skip: Sequence[str] = ("nan",)) -> Column:
    """Aggregate: first value in `order` whose trimmed text is non-empty and not a skip word; else ''."""
    t = clean_text(value)
    valid = (t != "") & ~F.lower(t).isin(*skip)
    return F.coalesce(F.min_by(t, F.when(valid, order)), F.lit(""))


def join_unique(value: Column | str, sep: str, skip: Sequence[str] = rules.JOIN_UNIQUE_SKIP) -> Column:
    """Aggregate: distinct trimmed values, blanks and skip words dropped, sorted by code point, joined."""
    t = clean_text(value)
    kept = F.when((t != "") & ~F.lower(t).isin(*skip), t)
    return F.array_join(F.array_sort(F.collect_set(kept)), sep)


def top_n(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first `n` rows per partition in `order`, numbered 1..n in `rank_col`."""
    w = Window.partitionBy(*partition_cols).orderBy(*order) if partition_cols else Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .filter(F.col(rank_col) <= n))


_SIZE_CHECKED: dict[int, tuple[DataFrame, DataFrame]] = {}


def _width(df: DataFrame) -> Column:
    """About how many bytes a row takes in a broadcast table."""
    flat = (T.NumericType, T.BooleanType, T.DatetimeType)
    sizes = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema if not isinstance(f.dataType, flat)]
    return sum(sizes, F.lit(16 + 8 * len(df.columns)).cast("long"))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast only after checking that its rows take at most `max_bytes`.

    Meant for dimension tables: the table is cached, measured once (the answer is
    remembered for this DataFrame object) and broadcast when small; a larger table is
    returned unmarked and joins by shuffle. Derive projections from the returned frame
    so the hint carries through them.
    """
    hit = _SIZE_CHECKED.get(id(df))
    if hit is not None and hit[0] is df:
        return hit[1]
    cached = df if df.is_cached else df.cache()
    size = cached.agg(F.sum(_width(cached))).first()[0] or 0
    out = F.broadcast(cached) if size <= max_bytes else cached
    _SIZE_CHECKED[id(df)] = (df, out)
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage: an eager checkpoint to the session's checkpoint folder.

    Used for intermediates that several later steps read, so their plan is neither
    recomputed per reader nor re-analysed as part of every downstream plan.
    """
    from marketmart.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


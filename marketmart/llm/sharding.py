"""Deals documents out to shards of bounded size by extendible hashing.

A shard is a prefix of bits of the documents' hashes. The directory starts with one shard for all; a
shard that is larger than the limit is split on its next bit, and all others stay as they are. So
shards have different depths, and a corpus that grows only splits the shards that overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.frames import free_name

STEP = 16   # bits that one pass over the documents looks at


def prefix(bits: Column, width: Column | int, length: Column) -> Column:
    """The first `length` of `width` bits as a number."""
    return F.when(length == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, (F.lit(width) - length).cast("int")))


def assign(docs: DataFrame, limit: int) -> DataFrame:
    """(doc_id, n_bytes, shard, depth) for each row of docs (doc_id, text).

    shard is the bits that the hashes of its documents begin with, depth their number; a corpus within
    `limit` bytes of text is the one shard ''. Null texts have 0 bytes. Rows that are equal can't be
    told apart and stay together, so only a shard of one document and its copies may exceed the limit.
    """
    rest = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.xxhash64("doc_id", "text").alias("hash")).checkpoint()
    done = None
    for base in range(0, 64, STEP):
        deep = base + STEP
        rest = rest.withColumn("cell", prefix(F.col("hash"), 64, F.lit(deep)))
        cells = rest.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"))
        levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(base), F.lit(deep))).alias("depth")).withColumn(
            "bits", prefix(F.col("cell"), deep, F.col("depth")))
        # the shallowest prefix that fits; sizes only shrink with depth
        fitting = levels.groupBy("depth", "bits").agg(F.sum("n_bytes").alias("held")).filter((F.col("held") <= limit) | (F.col("depth") == 64))
        depths = levels.join(fitting, ["depth", "bits"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        filed = rest.join(depths, "cell", "left").checkpoint()
        ready = filed.filter("depth is not null")
        done = ready if done is None else done.unionByName(ready)
        rest = filed.filter("depth is null").select("doc_id", "n_bytes", "hash")
        if rest.isEmpty():
            break
    bits = F.lpad(F.bin(prefix(F.col("hash"), 64, F.col("depth"))), 64, "0")
    return done.withColumn("bits", bits).select(
        "doc_id", "n_bytes", F.expr("right(bits, depth)").alias("shard"), F.col("depth").cast("int").alias("depth"))


def directory(assigned: DataFrame) -> DataFrame:
    """(shard, depth, n_docs, n_bytes): one entry for each shard that `assign` has filled."""
    return assigned.groupBy("shard", "depth").agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))


def locate(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """docs (doc_id, text, further columns) with the column shard, looked up in a `directory`.

    The documents may be new. Where the directory has no shard for their bits, since no document had them,
    they go to the one that splitting left empty there. An empty directory stands for one shard of all.
    A column of docs that is named shard is replaced.
    """
    parts = shards.select(F.explode(F.expr("transform(sequence(0, length(shard)), n -> left(shard, n))")).alias("shard")).distinct()
    halves = parts.filter("shard != ''").selectExpr("left(shard, length(shard) - 1) || if(endswith(shard, '0'), '1', '0') as shard")
    every = shards.select("shard").unionByName(halves.join(parts, "shard", "left_anti")).checkpoint()
    top = every.agg(F.min(F.length("shard"))).first()[0] or 0
    # a shallow directory has few entries and is broadcast; a deep one spreads the documents over many keys
    start, bits, entries = (free_name(docs, name) for name in ("start", "bits", "entries"))
    listed = every.groupBy(F.left("shard", F.lit(top)).alias(start)).agg(F.collect_list("shard").alias(entries))
    hashed = docs.drop("shard").withColumn(bits, F.lpad(F.bin(F.xxhash64(docs["doc_id"], docs["text"])), 64, "0"))
    found = hashed.withColumn(start, F.left(bits, F.lit(top))).join(listed, start, "left")
    own = F.get(F.filter(entries, lambda s: F.startswith(F.col(bits), s)), F.lit(0))
    return found.withColumn("shard", F.coalesce(own, F.lit(""))).drop(start, bits, entries)


def write_shards(docs: DataFrame, limit: int, path: str) -> DataFrame:
    """Write docs with all columns to `path`, one folder `shard=s<bits>` for each shard; returns the `directory`.

    `path` must not exist. The letter keeps leading zeros when the folders are read back.
    """
    shards = directory(assign(docs, limit)).checkpoint()
    named = locate(docs, shards).withColumn("shard", F.concat(F.lit("s"), "shard"))
    named.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return shards


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for shards of at most 16 MiB of text."""
    return assign(spark.read.parquet(f"{folder}/documents.parquet"), 16 << 20)

"""Merkle manifest of a dataset: one digest for all of it, and a short proof for each row.

The leaves of a tree are digests of rows. While more than one node is left, every eight neighbours are
hashed together. Each group of rows (say, a language) has a tree, and the roots of these trees are the
leaves of the tree above them.

Rows are numbered by a sort over ranges, so no group has to fit a task. A block of 512 neighbours keeps
each level of its tree as one string of hex digests in a row. A parent is then the hash of a fixed-width
substring, and the siblings of a node are the substrings on both sides of it. The roots of the blocks are
the nodes of the next round, until one is left. All of this is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FAN = 8               # nodes hashed together
LEVELS = 3            # levels of a block
WIDTH = 64            # hex digits of a digest
SEGMENTS = "array<struct<left:string,right:string>>"


def digest_of(values: Sequence[str | Column]) -> Column:
    """SHA-256 over columns: each as its length in UTF-8 bytes, a colon and its text, or `-` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest leads to with the siblings of its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `at` (from 0, within the same `tree`) and `total` to rows, sorted by `order` and then by their leaf.

    Rows are dealt out by range first. Each range is numbered by itself, from where the ones before it end.
    """
    dealt = rows.repartitionByRange("tree", *order, "leaf").withColumn("range", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("tree", "range").count()
    starts = counts.selectExpr("tree", "range", "sum(count) over (partition by tree order by range) - count as start",
                               "sum(count) over (partition by tree) as total")
    ranked = dealt.selectExpr("*", f"row_number() over (partition by tree, range order by {', '.join(order)}, leaf) - 1 as rank")
    return ranked.join(starts, ["tree", "range"]).withColumn("at", F.col("start") + F.col("rank")).drop("range", "rank", "start")


def _parents(level: Column) -> Column:
    """The level above: each run of eight digests in the string, hashed."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * FAN * WIDTH + 1, F.lit(FAN * WIDTH)), 256)), "")


def _sides(level: Column, at: Column) -> Column:
    """The siblings of node `at` of a level: what stands left and right of it in its run of eight."""
    first = at - at % FAN
    return F.struct(F.substring(level, first * WIDTH + 1, (at - first) * WIDTH).alias("left"),
                    F.substring(level, (at + 1) * WIDTH + 1, (first + FAN - 1 - at) * WIDTH).alias("right"))


def _climb(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give each node (tree, at, total, leaf, row) its proof and what `top` says of the root of its tree.

    `top` gets one row for each tree (tree, leaf) and returns it with `proof` and `found`.
    """
    size = FAN ** LEVELS
    blocks = (nodes.groupBy("tree", F.floor(F.col("at") / size).alias("block"))
              .agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("at", "leaf", "row"))).alias("nodes"))
              .withColumn("level0", F.array_join("nodes.leaf", "")))
    for k in range(LEVELS):   # a tree of few nodes ends before its block does
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > FAN ** k, _parents(below)).otherwise(below))
    blocks = blocks.checkpoint()
    roots = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / size).alias("total"),
                          F.col(f"level{LEVELS}").alias("leaf"))
    if roots.filter("total > 1").isEmpty():
        above = top(roots.select("tree", "leaf")).withColumn("block", F.lit(0).cast("long"))
    else:
        above = _climb(roots.withColumn("row", F.struct(F.col("at").alias("block"))), top).select("tree", "row.block", "proof", "found")

    height = sum((F.col("total") > FAN ** k).cast("int") for k in range(LEVELS))

    def with_proof(node):
        at = (node["at"] % size).cast("int")
        sides = F.array(*[_sides(F.col(f"level{k}"), F.floor(at / FAN ** k).cast("int")) for k in range(LEVELS)])
        return F.struct(node["leaf"].alias("leaf"), node["row"].alias("row"), F.concat(F.slice(sides, F.lit(1), height), "proof").alias("proof"))

    return (blocks.join(above, ["tree", "block"])
            .select("tree", "found", F.explode(F.transform("nodes", with_proof)).alias("node")).select("tree", "node.*", "found"))


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add `subroot`, `root` and `proof` to rows that hold their digest in the column `leaf`.

    There is a tree for each value of `group`, whose leaves ascend by `order`; its root is `subroot` (a
    single leaf is its own root). The subroots, ascending by group, lead to `root` in the same way. `proof`
    lists the siblings on the way from the leaf to `root`, which `fold` recomputes. Nulls form a group, come
    first in any order, and equal rows are leaves of their own. An empty table gives an empty result. All
    columns travel with the digests, so select only those needed; ones named like a result are replaced.
    """
    kept = rows.drop(*[c for c in rows.columns if c.lower() in ("subroot", "root", "proof") and c not in (leaf, group, order)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = kept.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct(*kept.columns).alias("row"))

    def join_trees(roots: DataFrame) -> DataFrame:
        leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "leaf", F.struct("tree", F.col("leaf").alias("subroot")).alias("row"))
        whole = _climb(_numbered(leaves, ["order"]), lambda root: root.select(
            "tree", F.array().cast(SEGMENTS).alias("proof"), F.col("leaf").alias("found")))
        return whole.select("row.tree", "proof", F.struct("row.subroot", F.col("found").alias("root")).alias("found"))

    return _climb(_numbered(nodes, ["order"]), join_trees).select("row.*", "found.subroot", "found.root", "proof")

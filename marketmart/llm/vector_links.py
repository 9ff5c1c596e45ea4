"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours, at first those that share a leaf of a
random-projection tree with it. In each round, the neighbours of a vector, in both directions, are
compared with each other, since neighbours of neighbours are often neighbours too, and lists take in
whatever is nearer. This ends when a round adds hardly any pair above the threshold. A group of near
copies may be larger than any list, so in the end the lists of linked vectors are enlarged to their
whole group, in double precision. An audit compares some vectors with all others, and more trees are
planted until enough of their links are found. Each vector counts the same there, and those with few
links are judged apart from those with many, so one large group can't hide that small ones were missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.components import components
from marketmart.llm.forest import matrix, plant, usable
from marketmart.llm.near_duplicates import single_groups

NEIGHBOURS = 8
CHUNK = 2048
MOST_TREES = 128      # planted at once; if the links found are still too few, that is an error
LINKS = "a long, b long, near float"


def _nearest_of(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k largest values of each row, the diagonal left out."""
    np.fill_diagonal(similar, -np.inf)
    k = min(k, len(similar) - 1)
    columns = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(similar)), k), columns.ravel()


def _pairs(rows: DataFrame, key: str, compare: Callable) -> DataFrame:
    """Neighbour pairs from groups of (key, id, unit): compare(similarities) picks the entries to give out."""
    def run(batches):
        for table in single_groups(batches):
            for at in range(0, len(table), CHUNK):
                part = table.slice(at, CHUNK)
                if len(part) > 1:
                    ids, units = part.column(1).to_numpy(), matrix(part.column(2)).astype(np.float32)
                    similar = units @ units.T
                    i, j = compare(similar)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j]), pa.array(similar[i, j])], ["a", "b", "near"])

    return rows.select(key, "id", "unit").repartition(key).sortWithinPartitions(key, "id").mapInArrow(run, LINKS)


def _lists(pairs: DataFrame, end: str = "a") -> DataFrame:
    """The NEIGHBOURS nearest pairs of each vector at one end."""
    other = "b" if end == "a" else "a"
    order = Window.partitionBy(end).orderBy(F.desc("near"), other)
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).drop("place")


def _planted(nodes: DataFrame, seed: int, trees: int) -> DataFrame:
    """First pairs: vectors of one label that share a leaf."""
    forest = plant(nodes.select(F.col("id").alias("vec_id"), F.col("unit").alias("embedding")), trees, 256, 50_000, seed)

    def file(batches):
        for batch in batches:
            units = matrix(batch.column(2))
            for i, tree in enumerate(forest):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaves(units) * len(forest) + i)], ["id", "label", "unit", "leaf"])

    filed = nodes.select("id", F.col("label").cast("string").alias("label"), "unit").mapInArrow(file, "id long, label string, unit array<float>, leaf long")
    return _pairs(filed.withColumn("key", F.xxhash64("label", "leaf")), "key", lambda s: _nearest_of(s, NEIGHBOURS))


def _descend(lists: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Refine the lists until a round adds hardly any pair above the threshold.

    That is less than one in a thousand of the pairs in lists with room for more. Full lists, as in large
    groups, can't grow and don't count.
    """
    def count(df):
        sizes = df.filter(F.col("near") >= least).groupBy("a").agg(F.count("*").alias("n"))
        return sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("n") < NEIGHBOURS, F.col("n"))), F.lit(0))).first()

    before, _ = count(lists)
    while True:
        backward = _lists(lists, "b").select(F.col("b").alias("centre"), F.col("a").alias("id"))
        around = lists.select(F.col("a").alias("centre"), F.col("b").alias("id")).unionByName(backward).distinct()
        found = _pairs(around.join(nodes.select("id", "unit"), "id"), "centre", lambda s: _nearest_of(s, 3))
        lists = _lists(lists.unionByName(found).groupBy("a", "b").agg(F.max("near").alias("near"))).checkpoint()
        now, growing = count(lists)
        if now - before <= growing * 0.001:
            return lists
        before = now


def _whole_groups_linked(groups: DataFrame, least: float) -> DataFrame:
    """(id, links, low) from groups (part, id, embedding, copies): every two vectors of a group are compared.

    links: copies of other vectors linked with id; low: an id that links lead to. A group larger than
    CHUNK is dealt out so that every two chunks meet in some task.
    """
    sizes = groups.groupBy("part").agg(F.count("*").alias("n"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = (groups.join(sizes, "part").withColumn("own", F.pmod(F.xxhash64("id"), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .withColumn("key", F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")))
             .withColumn("alone", F.col("own") == F.col("other")))

    def run(batches):
        for table in single_groups(batches):
            ids, own, copies = (table.column(k).to_numpy() for k in ("id", "own", "copies"))
            alone = table.column("alone").to_numpy()
            if not alone.all():          # two chunks: their own pairs are compared where each is alone
                keep = ~alone
                ids, own, copies = ids[keep], own[keep], copies[keep]
                vectors = matrix(table.column("embedding"))[keep]
            else:
                vectors = matrix(table.column("embedding"))
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = units @ units.T >= least
            np.fill_diagonal(linked, False)
            if not alone.all():
                linked &= own[:, None] != own
            low, last = np.arange(len(ids)), None
            while last is None or (low != last).any():
                last = low
                low = np.minimum(low, np.where(linked, low, len(low)).min(1))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ copies), pa.array(ids[low])], ["id", "links", "low"])

    return (dealt.select("key", "id", "own", "alone", "copies", "embedding").repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(run, "id long, links long, low long"))


def _recall(nodes: DataFrame, found: DataFrame, least: float, audited: int) -> float:
    """Mean share of its links that was found for a vector, in the class of vectors where it is lowest.

    Classes go by the number of links, in powers of NEIGHBOURS. About `audited` vectors of each are
    compared with all others, and ten times as many of those without links. Each of the latter that does
    have links stands for as many missed vectors as its share of the sample.
    """
    counts = nodes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").select(
        "id", "label", "embedding", F.coalesce("links", F.lit(0)).alias("links"))
    counts = counts.withColumn("class", F.when(F.col("links") > 0, F.floor(F.log(float(NEIGHBOURS), "links") + 1e-9).cast("int")).otherwise(-1))
    sizes = {r["class"]: r["count"] for r in counts.groupBy("class").count().collect()}
    some = pd.concat([counts.filter(F.col("class") == k).orderBy(F.xxhash64("id")).limit(audited * (10 if k < 0 else 1)).toPandas()
                      for k in sorted(sizes)] or [pd.DataFrame()])
    if some.empty:
        return 1.0
    probes = np.stack(some.embedding.map(np.array))
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    ids, labels = some.id.to_numpy(), some.label.astype(str).to_numpy()

    def run(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(2))
            near = probes @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T >= least
            probe, other = np.nonzero(near)
            names, own, copies = np.array(batch.column(1).to_pylist()), batch.column(0).to_numpy(), batch.column(3).to_numpy()
            linked = (labels[probe] == names[other]) & (ids[probe] != own[other])
            np.add.at(total, probe[linked], copies[other[linked]])
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["probe", "n"])

    true = np.zeros(len(ids), np.int64)
    for probe, n in (nodes.select("id", F.col("label").cast("string"), "embedding", "copies")
                     .mapInArrow(run, "probe long, n long").groupBy("probe").agg(F.sum("n")).collect()):
        true[probe] = n
    kind, links = some["class"].to_numpy(), some.links.to_numpy()
    share = np.minimum(links / np.maximum(true, 1), 1.0)
    missed = true[(kind < 0) & (true > 0)]
    weight = sizes.get(-1, 0) / max((kind < 0).sum(), 1)
    missed_class = np.floor(np.log(missed) / np.log(NEIGHBOURS) + 1e-9).astype(int)
    means = [1.0]
    for k in {*kind[kind >= 0].tolist(), *missed_class.tolist()}:
        known = sizes.get(k, 0)
        means.append((share[kind == k].mean() * known if known else 0.0) / (known + weight * (missed_class == k).sum()))
    return float(min(means))


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.95, audited: int = 50) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, embedding, label).

    Vectors of one label are linked if their cosine is at least `least`. component_id is the smallest
    vec_id that links lead to. Vectors that are null, zero or hold null or non-finite components, and
    those without a label, are linked with nothing. Equal vectors are compared once and counted as
    often as they come. If the share of links found stays below `recall`, that is an error.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    valid = usable(rows).filter("label is not null")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    nodes = (valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
             .withColumn("length", length).withColumn("unit", F.transform("embedding", lambda x: (x / F.col("length")).cast("float")))
             .drop("length").checkpoint())
    trees, pairs = 2, None
    while True:
        more = _planted(nodes, trees, trees)
        pairs = more if pairs is None else pairs.unionByName(more)
        pairs = _descend(_lists(pairs.groupBy("a", "b").agg(F.max("near").alias("near"))).checkpoint(), nodes, least)
        linked = pairs.filter(F.col("near") >= least - 1e-5)
        groups = components(linked).select("id", F.col("component").alias("part")).join(nodes.drop("unit"), "id")
        found = _whole_groups_linked(groups, least).checkpoint()
        share = _recall(nodes, found, least, audited)
        if share >= recall:
            break
        if trees >= MOST_TREES:
            raise RuntimeError(f"only {share:.3f} of the links of some vectors were found, less than {recall}")
        trees *= 2
    whole = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (nodes.select("id", "label", "embedding", "copies").join(links, "id", "left").join(whole, "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    named = valid.join(known, ["label", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    others = rows.join(valid.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(others).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all vectors of one label with a cosine of 0.93 or more."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document is the set of its word shingles. MinHash samples of the set serve twice: bands of samples
put similar sets into the same buckets, and all samples together are folded into an odd sketch, a
bitmap in which each sample flips one bit. Equal samples cancel out when two sketches are combined by
exclusive or, so the number of bits left tells how many differ. Sketches rule out most candidates; the
rest are confirmed on their full sets. Documents with equal sets are one node of the graph of links.

Buckets are only used to find groups of sets that could be linked: each gives out no more than a
forest that joins what its sketches do not rule out. The texts of a group then meet in one task, or
chunk by chunk in several, where pairs are checked from the most similar down, leaving out those that
confirmed links already join. What is left to give out is a forest again, however large the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import components

SAMPLES = 100
MISSED = 0.001        # most pairs at the least similarity that may share no band
SKETCH_BITS = 512
RUN_BYTES = 1 << 20
CHUNK = 2048
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles of `width` words.

    A-Z are lower-cased; words lie between ASCII white space. A text with fewer words is one shingle,
    one without any has none.
    """
    raw = [(t or "").encode().lower() for t in texts]
    start = 0
    while start < len(raw):
        stop, size = start, 0
        while stop < len(raw) and (stop == start or size + len(raw[stop]) < RUN_BYTES):
            size += len(raw[stop]) + 1
            stop += 1
        yield from _run_sets(raw[start:stop], width)
        start = stop


def _run_sets(raw: list[bytes], width: int) -> Iterator[np.ndarray]:
    line = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    gap = SPACE[line]
    turns = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    begin, end = turns[::2], turns[1::2]
    sums = np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(line)), dtype=np.uint64)
    words = mix((sums[end - 1] - sums[begin - 1]) * powers(INVERSE, len(line))[begin])
    edges = np.searchsorted(begin, np.cumsum([1, *(len(r) + 1 for r in raw)]))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = words[a:b]
        n = max(len(own) - width + 1, min(len(own), 1))
        whole = np.full(n, min(len(own), width), np.uint64)
        for k in range(min(width, len(own))):
            whole = whole * ODD + own[k:k + n]
        yield np.unique(mix(whole))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the hash functions given by odd factors."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 256):
        np.minimum(low, (shingles[i:i + 256, None] * factors).min(0), out=low)
    return low


def band_rows(level: float) -> int:
    """How many samples make a band, for links from a similarity of `level` up; fewer find less similar pairs."""
    for rows in (5, 4, 2, 1):
        if (1 - level ** rows) ** (SAMPLES // rows) <= MISSED:
            return rows
    raise ValueError(f"{SAMPLES} samples can't find pairs with a similarity of {level}")


def sketches(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, odd) for each text; set_key is equal for equal sets, null for empty ones."""
    n_bands = SAMPLES // rows

    def run(batches):
        factors = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * ODD) | np.uint64(1)
        salt = factors * ODD
        weights = powers(BASE, rows)
        for batch in batches:
            sizes, keys, bands, odd = [], [], [], []
            for found in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), bands.append(None), odd.append(None)
                    continue
                low = signature(found, factors)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(mix((low.reshape(n_bands, rows) * weights).sum(1, dtype=np.uint64) + salt[:n_bands]).view(np.int64))
                flips = np.bincount((mix(low + salt) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
                odd.append(np.packbits(flips & 1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "odd"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>, odd binary")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut anew so that no value of it spans two tables; a table may hold several."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        turns = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if kept and len(keys) and kept[-1].column(0)[-1].as_py() != keys[0]:
            turns = np.concatenate([[0], turns])
        if len(turns):
            yield pa.Table.from_batches([*kept, batch.slice(0, turns[-1])])
            kept = []
            batch = batch.slice(turns[-1])
        if batch.num_rows:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def single_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, one table for each value of it."""
    for table in whole_groups(batches):
        keys = table.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield table.slice(a, b - a)


def _similar_pairs(keys: np.ndarray, odd: np.ndarray, most_bits: int) -> np.ndarray:
    """Row pairs with equal keys (sorted) whose sketches differ in at most `most_bits`, and the bits that differ."""
    ends = np.searchsorted(keys, keys, side="right")
    rows = np.arange(len(keys))
    found = [np.zeros((3, 0), np.int32)]
    lag = 1
    while len(rows := rows[rows + lag < ends[rows]]):
        for at in range(0, len(rows), 1 << 15):
            i = rows[at:at + (1 << 15)]
            bits = np.bitwise_count(odd[i] ^ odd[i + lag]).sum(1, dtype=np.int64)
            near = bits <= most_bits
            if near.any():
                found.append(np.stack([i[near], i[near] + lag, bits[near]]).astype(np.int32))
        lag += 1
    return np.concatenate(found, axis=1)


def join_rows(low: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each row is joined to, when the pairs (i, j) are added to what `low` joins."""
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        for end in (i, j, low[i], low[j]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _in_chunks(members: DataFrame, by: str, size: int) -> DataFrame:
    """Rows (by, id, ...) with a key under which all rows of a value of `by` meet two by two.

    A value with more than `size` rows is dealt out in chunks, and every two chunks share a key.
    """
    chunks = F.ceil(F.col("n") / size).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    sizes = members.groupBy(by).agg(F.count("*").alias("n")).filter("n > 1")
    return (members.join(sizes, by).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("key", F.xxhash64(by, F.least("own", "other"), F.greatest("own", "other"))))


def _could_link(members: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) that join all sets of a bucket which their sketches allow to be linked. members: bucket, id, odd."""
    def run(batches):
        for table in whole_groups(batches):
            keys, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
            odd = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint64).reshape(len(keys), -1)
            i, j, _ = _similar_pairs(keys, odd, most_bits)
            low = join_rows(np.arange(len(ids)), i, j)
            moved = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], ["a", "b"])

    return (_in_chunks(members, "bucket", CHUNK).select("key", "id", "odd").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long"))


def _confirmed(texts: DataFrame, width: int, percent: int, most_bits: int) -> DataFrame:
    """Pairs (a, b) that join all sets of a group that confirmed links join. texts: part, id, odd, text."""
    def run(batches):
        for table in single_groups(batches):
            ids = table.column(1).to_numpy()
            odd = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint64).reshape(len(ids), -1)
            sets = list(shingle_sets(table.column(3).to_pylist(), width))
            i, j, bits = _similar_pairs(np.zeros(len(ids), np.int64), odd, most_bits)
            order = np.argsort(bits, kind="stable")
            i, j = i[order], j[order]
            low = np.arange(len(ids))
            step = len(ids)
            while len(i):
                linked = [(x, y) for x, y in zip(i[:step].tolist(), j[:step].tolist()) if similar(sets[x], sets[y], percent)]
                if linked:
                    low = join_rows(low, *np.array(linked).T)
                apart = low[i[step:]] != low[j[step:]]
                i, j = i[step:][apart], j[step:][apart]
            moved = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], ["a", "b"])

    return (_in_chunks(texts, "part", CHUNK // 2).select("key", "id", "odd", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long"))


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least `percent` percent of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    at = np.searchsorted(x, y)
    shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text).

    Documents are linked if their sets of `width`-word shingles share at least `percent` percent of
    their union; component_id is the smallest doc_id that links lead to. Null and empty texts and
    texts without words are linked with nothing, nor are rows without a doc_id, which get no component
    and are kept. Rows with the same doc_id count as one document with several texts.
    """
    level = percent / 100
    apart = SAMPLES * min(1.0, 1 - level + 4.5 * math.sqrt(level * (1 - level) / SAMPLES))
    most_bits = int(SKETCH_BITS / 2 * (1 - math.exp(-4 * apart / SKETCH_BITS))) + 1

    drawn = sketches(docs, width, band_rows(level)).checkpoint()
    nodes = (drawn.filter("set_key is not null and doc_id is not null").groupBy("set_key")
             .agg(F.min(F.struct("doc_id", "bands", "odd")).alias("one")).select("set_key", F.col("one.doc_id").alias("id"), "one.bands", "one.odd"))
    members = nodes.select("id", "odd", F.explode("bands").alias("bucket"))
    parts = components(_could_link(members, most_bits))
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(parts.withColumnRenamed("component", "part"), "id")
             .join(nodes.select("id", "odd"), "id").select("part", "id", "odd", "text"))
    whole = components(_confirmed(texts, width, percent, most_bits))

    least = nodes.select("set_key", "id").join(whole, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return drawn.select("doc_id", "n_shingles", "set_key").join(least, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85 percent of their three-word shingles."""
    return group(spark.read.parquet(f"{folder}/documents.parquet"), 3, 85)

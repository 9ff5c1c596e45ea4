"""Formats conversations for training as one prefix tree, in which shared first turns stand once.

A turn is written as `<|im_start|>role<|im_sep|>text<|im_end|>`; `<|` and backslashes in a role or text
are escaped, so the turns can always be read back. Conversations that begin with the same turns share
the nodes of these turns. The tokens of the nodes are laid out depth-first. A node's position ids go on
from its parent's, whatever lies between them in the layout, and its tokens may attend to themselves
and to the intervals of its ancestors.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm.bpe import encoder
from marketmart.llm.frames import add_struct, slices

OPEN, SEPARATOR, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(CLOSE), re.DOTALL)


def escaped(text: Column) -> Column:
    """Text in which no control string is left; null is empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): per conversation its turns in order with the key of the tree node that each leads to.

    Rows are ordered by turn, equal turns by role and text; each row is a turn. Rows without a conv_id
    are one conversation.
    """
    turn = F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    chained = F.aggregate(
        F.array_sort(F.collect_list(turn)), F.array().cast("array<struct<role: string, text: string, key: string>>"),
        lambda done, t: F.concat(done, F.array(F.struct(
            t.role.alias("role"), t.text.alias("text"),
            F.md5(F.concat(F.when(F.size(done) > 0, F.element_at(done, -1).key).otherwise(""), t.role, F.lit(SEPARATOR), t.text).cast("binary")).alias("key")))))
    return conversations.groupBy("conv_id").agg(chained.alias("turns"))


def _nodes(ordered: DataFrame, vocabulary: str) -> DataFrame:
    """One row per tree node, depth-first, from conversations in the order of their keys.

    A conversation adds the turns that the one before it lacks, so each node is encoded once. Only the
    first conversation of a partition adds all of its turns; `_opened` tells which of them stand before.
    """
    fields = pa.schema([("part", pa.int32()), ("depth", pa.int32()), ("key", pa.string()), ("ids", pa.list_(pa.int32())),
                        ("loss_from", pa.int32()), ("loss_to", pa.int32())])

    def run(batches):
        coder, part, before = encoder(vocabulary), TaskContext.get().partitionId(), []
        for batch in batches:
            for piece in slices(batch):
                made = []
                for turns in piece.column("turns").to_pylist():
                    keys = [t["key"] for t in turns]
                    shared = next((i for i, (a, b) in enumerate(zip(before, keys)) if a != b), min(len(before), len(keys)))
                    for depth, t in enumerate(turns[shared:], shared):
                        head, body = coder.encode(OPEN + t["role"] + SEPARATOR), coder.encode(t["text"])
                        stop = len(head) + len(body) if t["role"] == "assistant" else len(head)
                        made.append((part, depth, t["key"], np.concatenate([head, body, coder.encode(CLOSE)]), len(head), stop))
                    before = keys
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), fields)], schema=fields)

    return ordered.select("turns").mapInArrow(run, "part int, depth int, key string, ids array<int>, loss_from int, loss_to int")


def _opened(nodes: DataFrame) -> dict[int, tuple[int, list]]:
    """Per partition of `_nodes`, where its layout starts and the path (key, start, stop) that is open there.

    Each partition gives only its first and its last path, about as much as a sort by range samples.
    """
    def ends(batches):
        first, last, at, part = [], [], 0, None
        for batch in batches:
            for part, depth, key, size in zip(*(c.to_pylist() for c in batch.columns)):
                node = {"key": key, "start": at, "stop": at + size}
                if depth == len(first) == len(last):
                    first.append(node)
                last[depth:] = [node]
                at += size
        if last:
            yield pa.RecordBatch.from_pylist([{"part": part, "size": at, "first": first, "last": last}])

    path_type = "array<struct<key: string, start: long, stop: long>>"
    rows = (nodes.select("part", "depth", "key", F.size("ids"))
            .mapInArrow(ends, f"part long, size long, first {path_type}, last {path_type}").collect())
    opened, path, at = {}, [], 0
    for row in sorted(rows, key=lambda r: r.part):
        opened[row.part] = at, path
        known = {node[0]: node for node in path}
        at -= max((node.stop for node in row.first if node.key in known), default=0)
        path = [known.get(node.key, (node.key, at + node.start, at + node.stop)) for node in row.last]
        at += row.size
    return opened


def _lay(path: list, key: str, start: int, stop: int) -> tuple:
    """Add a node to the open path and return the intervals before it; those that touch become one."""
    above = path[-1][1] if path else ()
    touching = above and above[-1][1] == start
    path.append((key, (*above[:-1], (above[-1][0], stop)) if touching else (*above, (start, stop))))
    return above


def prefix_tree(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """The tree of all conversations (conv_id, turn, role, text), one row per node.

    key; ids, the node's tokens; loss_from and loss_to, the tokens of an assistant's text, as places in
    ids; start, the place of the first token in the depth-first layout; position, its position id;
    attends, the intervals of the layout that its tokens see besides their own node, from the root on.
    Ancestors that lie side by side share one interval, so a long conversation without branches has one
    for each node. `conversations` may also be the result of `paths`.
    """
    found = conversations if conversations.columns == ["conv_id", "turns"] else paths(conversations)
    # a path sorts before the paths that it begins, so the order of paths is depth-first; conv_id spreads equal ones
    order = [F.transform("turns", lambda t: t.key), F.col("conv_id")]
    nodes = _nodes(found.repartitionByRange(*order).sortWithinPartitions(*order), vocabulary).checkpoint()
    opened = _opened(nodes)

    def place(batches):
        path = None
        for batch in batches:
            lengths = np.diff(batch.column("ids").offsets.to_numpy()).tolist()
            kept, starts, attends = [], [], []
            for row, (part, depth, key, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "depth", "key")), lengths)):
                if path is None:
                    (at, before), path = opened[part], []
                    for node in before:
                        _lay(path, *node)
                if depth < len(path) and path[depth][0] == key:
                    continue
                del path[depth:]
                kept.append(row)
                starts.append(at)
                attends.append([{"start": a, "stop": b} for a, b in _lay(path, key, at, at + n)])
                at += n
            rest = batch.select(["key", "ids", "loss_from", "loss_to"]).take(pa.array(kept, pa.int64()))
            interval = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(starts, pa.int64()), pa.array(attends, pa.list_(interval))],
                                             [*rest.schema.names, "start", "attends"])

    placed = nodes.mapInArrow(place, "key string, ids array<int>, loss_from int, loss_to int, start long, attends array<struct<start: long, stop: long>>")
    return placed.withColumn("position", F.aggregate("attends", F.lit(0).cast("long"), lambda n, i: n + i.stop - i.start))


def read_back(tree: DataFrame, found: DataFrame, vocabulary: str) -> DataFrame:
    """(conv_id, formatted, turns, learned): the conversations as the tree holds them.

    found: the result of `paths`, which names each conversation's nodes. Of these, only the last and
    those in the intervals that it attends to are read. turns holds the unescaped roles and texts,
    learned the unescaped text under the loss mask.
    """
    named = found.select("conv_id", F.explode(F.transform("turns", lambda t: t.key)).alias("key"))
    whole = named.join(tree, "key").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "start", "ids", "loss_from", "loss_to"))).alias("nodes"),
        F.max_by(F.struct("start", "attends"), "position").alias("last"))
    seen = F.filter("nodes", lambda n: (n.start == F.col("last.start")) | F.exists("last.attends", lambda i: (n.start >= i.start) & (n.start < i.stop)))
    whole = whole.select("conv_id", seen.alias("nodes"))

    def make():
        coder = encoder(vocabulary)

        def work(conversations):
            made = []
            for nodes in conversations:
                ids = [np.array(n["ids"], np.int32) for n in nodes]
                text = coder.decode(np.concatenate(ids))
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)]
                learned = "".join(unescape(coder.decode(i[n["loss_from"]:n["loss_to"]])) for i, n in zip(ids, nodes))
                made.append((text, turns, learned))
            return [pa.array(c, f.type) for c, f in zip(zip(*made), kinds)]
        return work

    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    fields = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("turns", T.ArrayType(turn)), T.StructField("learned", T.StringType())])
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = pa.schema([("formatted", pa.string()), ("turns", pa.list_(pair)), ("learned", pa.string())])
    return add_struct(whole, "nodes", "made", fields, make).select("conv_id", "made.*")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations as a tree and read them back; digests stand for turns and learned text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = paths(conversations).checkpoint()
    back = read_back(prefix_tree(found, vocabulary), found, vocabulary)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

"""Repairs conversations whose turns are out of order, with the fewest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Each turn may be kept (0), given the role user or assistant (1) or deleted (2), and an empty user or
assistant turn may be inserted anywhere (5). Blank turns and repeated ones have to be deleted; a turn
that breaks off adds 5 when it stays. Places between turns and what the repaired text so far ends with
form a lattice of edits. Two Dijkstra searches, one from its start and one from its end, go on until no
further path can be as cheap as the best one at which they met; of all cheapest paths the one whose
letters come first in ASCII is taken (D delete, I insert, K keep, R new role).

The turns of a conversation stream through one task in order: first short facts about each, from which
the edits follow, then the texts, of which only a batch is in memory. Long conversations are searched in
blocks, for every way to enter and leave a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketmart.llm.frames import SLICE_BYTES, slices

BLOCK = 256           # turns searched at once
SPACES = " \t\n\x0b\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# What the repaired turns end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
SOUND = (NOTHING, ASSISTANT)
INSERTS = [("I", 5, end, AFTER[end, WANTED[end]]) for end in WANTED]


@lru_cache(maxsize=None)
def edits_of(turn: str) -> list[tuple[str, int, int, int]]:
    """(letter, cost, end before, end after) of each edit of a turn.

    A turn is written as the initial of its role (`x` if none of s, u and a), in upper case when its text
    breaks off, or as `-` when it has to go.
    """
    out = [("D", 2, end, end) for end in WANTED]
    if turn != "-":
        broken = 5 if turn.isupper() else 0
        out += [("K", broken, end, after) for (end, role), after in AFTER.items() if role == turn.lower()]
        out += [("R", broken + 1, end, AFTER[end, role]) for end, role in WANTED.items()]
    return out


@lru_cache(maxsize=1 << 16)
def cheapest(turns: str, start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from the end `start` to one in `goals`, or None."""
    last = len(turns)

    def onward(node):
        at, end = node
        for letter, cost, before, after in INSERTS:
            if before == end:
                yield letter, cost, (at, after)
        if at < last:
            for letter, cost, before, after in edits_of(turns[at]):
                if before == end:
                    yield letter, cost, (at + 1, after)

    def backward(node):
        at, end = node
        for letter, cost, before, after in INSERTS:
            if after == end:
                yield letter, cost, (at, before)
        if at:
            for letter, cost, before, after in edits_of(turns[at - 1]):
                if after == end:
                    yield letter, cost, (at - 1, before)

    first = (0, start)
    ahead, behind = {first: 0}, {(last, goal): 0 for goal in goals}
    heaps = [(0, first)], [(0, node) for node in sorted(behind)]
    best = 0 if first in behind else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        near, far, steps = (behind, ahead, backward) if side else (ahead, behind, onward)
        cost, node = heappop(heaps[side])
        if cost > near[node]:
            continue
        for _, more, other in steps(node):
            if cost + more < near.get(other, float("inf")):
                near[other] = cost + more
                heappush(heaps[side], (cost + more, other))
            best = min(best, cost + more + far.get(other, float("inf")))
    if best == float("inf"):
        return None

    # Nodes of the first search from which a cheapest path crosses over to the second.
    crossing = [node for node, cost in ahead.items()
                if any(cost + more + behind.get(other, float("inf")) == best for _, more, other in onward(node))]
    leads = set(crossing)
    while crossing:
        node = crossing.pop()
        for _, more, other in backward(node):
            if other not in leads and ahead.get(other, float("inf")) + more == ahead[node]:
                leads.add(other)
                crossing.append(other)

    node, spent, letters = first, 0, []
    while not (node[0] == last and node[1] in goals and spent == best):
        letter, more, node = min(
            step for step in onward(node)
            if spent + step[1] + behind.get(step[2], float("inf")) == best
            or (step[2] in leads and ahead[step[2]] == spent + step[1]))
        spent += more
        letters.append(letter)
    return best, "".join(letters)


class Edits:
    """Cheapest edits of a conversation whose turns are added one by one."""

    def __init__(self) -> None:
        self.waiting: list[str] = []
        self.paths = {NOTHING: (0, "")}

    def add(self, turn: str) -> None:
        if len(self.waiting) == BLOCK:
            self._search([(end,) for end in WANTED])
        self.waiting.append(turn)

    def _search(self, exits: list[tuple[int, ...]]) -> None:
        turns, paths = "".join(self.waiting), {}
        for goals in exits:
            found = [(cost + step[0], letters + step[1]) for end, (cost, letters) in self.paths.items()
                     if (step := cheapest(turns, end, goals))]
            if found:
                paths[goals[0]] = min(found)
        self.waiting, self.paths = [], paths

    def finish(self) -> tuple[int, str]:
        self._search([SOUND])
        return self.paths[SOUND[0]]


REPORT = T.StructType([T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [T.StructField("audit", T.StringType())])
LISTED, FACTS, TEXTS = range(3)


def _survey(facts) -> dict:
    """The report on a conversation from the facts about its turns, in order."""
    report = dict.fromkeys(REPORT.names[:5], 0)
    edits, before, lowest, highest, distinct = Edits(), None, None, None, 0
    for _, _, turn, fault, role, _ in facts:
        if fault:
            report[fault] += 1
        edits.add("-" if fault in ("blank", "duplicate") else
                  (role if role in ROLES else "x").upper() if fault else role if role in ROLES else "x")
        report["illegal"] += before is not None and before + role not in ("su", "ua", "au")
        before = role
        if turn is not None:
            lowest = turn if lowest is None else lowest
            distinct += turn != highest
            highest = turn
    if distinct:
        report["gaps"] = highest - lowest + 1 - distinct
    report["cost"], report["audit"] = edits.finish()
    return report


def _apply(letters: str, texts) -> Iterator[tuple]:
    """(edit, turn, role, text) of every edit; the role and text of a deleted turn are its own."""
    end = NOTHING
    for letter in letters:
        turn, role, text = (None, None, "") if letter == "I" else next((t, r, x) for _, _, t, _, r, x in texts)
        if letter in "IR":
            role = ROLES[WANTED[end]]
        if letter != "D":
            end = AFTER[end, role[0]]
        yield letter, turn, role, text


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The edits that repair each conversation of `turns` (conv_id, turn, role, text), and a report on it.

    Each conversation gives a row with step 0 that holds only `report`: `gaps` (numbers missing between its
    smallest and largest turn), `blank`, `duplicate` and `truncated` turns (the first that applies to a turn
    counts), `illegal` neighbours, and `cost` and `audit`, the letters of the edits. Then each edit is a row:
    step from 1, edit, turn, role and text. The repaired conversation is what remains without the rows `D`.
    All rows of a conversation stand in one partition, together and in order.

    Turns are taken by number, null first, equal numbers in an order that depends only on role and text. A
    null role or text counts as empty. Turns without conv_id form one conversation. `conversations` lists in
    conv_id further ones to report, which may have no turns. Other columns are ignored.
    """
    key, number = turns.schema["conv_id"].dataType, T.LongType()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    given = (turns.select("conv_id", F.col("turn").cast(number).alias("turn"), role.alias("role"), text.alias("text"))
             .withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    said = F.rtrim("text", F.lit(SPACES))
    facts = given.select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("role"),
                         (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"))
    copy = F.expr("row_number() over (partition by conv_id, digest order by turn)") > 1
    fault = F.when(F.col("blank"), "blank").when(copy, "duplicate").when(~F.col("ended"), "truncated")
    none = F.lit(None).cast("string")
    rows = (facts.select("conv_id", F.lit(FACTS).alias("part"), "turn", "digest", fault.alias("fault"), "role", none.alias("text"))
            .unionByName(given.select("conv_id", F.lit(TEXTS).alias("part"), "turn", "digest", none.alias("fault"), "role", "text")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast(key)).distinct().withColumn("part", F.lit(LISTED)),
                                allowMissingColumns=True)
    rows = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")
            .select("conv_id", "part", "turn", "fault", "role", "text"))

    schema = T.StructType([T.StructField("conv_id", key), T.StructField("step", number), T.StructField("edit", T.StringType()),
                           T.StructField("turn", number), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("report", REPORT)])
    arrow = to_arrow_schema(schema)

    def repaired(batches):
        stream = (row for batch in batches for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns)))
        for conv, rows in groupby(stream, key=lambda row: row[0]):
            report, texts = _survey(()), iter(())
            for part, group in groupby(rows, key=lambda row: row[1]):
                if part == FACTS:
                    report = _survey(group)
                elif part == TEXTS:
                    texts = group
                    break
            yield conv, 0, None, None, None, None, report
            for step, edit in enumerate(_apply(report["audit"], texts), 1):
                yield conv, step, *edit, None

    def run(batches):
        held, size = [], 0
        for row in repaired(batches):
            held.append(row)
            size += 200 + len(row[5] or "")
            if size > SLICE_BYTES:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair`: its report, and the SHA-256 of its `role:text` lines as repaired.

    Lines are joined by a line feed. The texts are hashed as they stream by.
    """
    schema = T.StructType([repaired.schema["conv_id"], *REPORT.fields, T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        known, digest, empty = None, None, True
        for batch in batches:
            done = []
            for conv, edit, role, text, report in zip(*(c.to_pylist() for c in batch.columns)):
                if report is not None:
                    if known:
                        done.append((*known, digest.hexdigest()))
                    known, digest, empty = (conv, *report.values()), hashlib.sha256(), True
                elif edit != "D":
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            if done:
                yield _batch(done, arrow)
        if known:
            yield _batch([(*known, digest.hexdigest())], arrow)

    return repaired.select("conv_id", "edit", "role", "text", "report").mapInArrow(run, schema)

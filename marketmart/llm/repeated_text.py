"""Removes passages that occur more than once in a corpus, byte by byte.

The corpus is never sorted as a whole. Every window of `size` bytes names one anchor inside it, the
gram with the smallest hash, so equal windows name the same anchor at the same place. Anchors met once
are dropped. Stretches of text around an anchor that are equal as a whole are repeated as a whole, and
one of them stands for all. Around each anchor with different stretches, these come together from all
shards, and their Burrows-Wheeler orders are merged by refining an interleave: starting from one interval for each anchor, every step
deals the texts out by their next byte and keeps their order otherwise. The order after a step is that
of the texts read backwards from there, and next to each text stands the length of what it shares with
its neighbour. Where that reaches `size`, the window is repeated. An anchor with more than BLOCK
stretches, such as one in a licence that many texts quote, could fill a task's memory. There, hashes of
single windows are counted instead.

Passages counted in words are found in the same way, in texts in which each word is a digest of WORD bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.frames import free_name, slices
from marketmart.llm.near_duplicates import BASE, INVERSE, ODD, SPACE, mix, powers, whole_groups

GRAM = 100            # bytes of an anchor
SEGMENT = 1 << 19     # bytes of text looked at together
BLOCK = 8192          # texts around anchors that are ordered together; one anchor never has more of them in a task
NONE = 256            # stands for the place before or after a text
WORD = 8              # bytes that stand for a word


def words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends, and its hash.

    Words lie between ASCII white space; each Chinese or Japanese character is a word of its own.
    """
    line = np.frombuffer(raw, np.uint8)
    gap = SPACE[line]
    wide = (line >= 0xE3) & (line <= 0xE9)      # the first of a character's three bytes
    turn = (np.diff(gap.astype(np.int8), prepend=-1) != 0) | wide
    turn[3:] |= wide[:-3]
    begin = np.flatnonzero(turn)
    end = np.append(begin[1:], len(line))[:len(begin)]
    begin, end = begin[~gap[begin]], end[~gap[begin]]
    sums = np.append(np.uint64(0), np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(line)), dtype=np.uint64))
    return begin, end, mix((sums[end] - sums[begin]) * powers(INVERSE, len(line))[begin])


def _digests(text: str) -> bytes:
    """The text with WORD bytes for each word and nothing between them."""
    return words(text.encode())[2].tobytes()


def segments(texts: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of text of about SEGMENT bytes: bytes, then for each part its text's number, start in the run and start in the text.

    Long texts come in parts that overlap by size - 1 bytes, so each window lies in exactly one part.
    """
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - size + 1, SEGMENT):
            parts.append((i, at, text[at:at + SEGMENT + size - 1]))
            held += len(parts[-1][2])
            if held >= SEGMENT:
                yield _run(parts)
                parts, held = [], 0
    if parts:
        yield _run(parts)


def _run(parts):
    lengths = np.array([len(p) for _, _, p in parts])
    return (np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), np.array([i for i, _, _ in parts]),
            np.cumsum(lengths) - lengths, np.array([at for _, at, _ in parts]))


def anchors(line: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that name the same anchor: its hash, a hash of all their text, the first window's place, its distance to the anchor, the number of windows."""
    n = len(line) - GRAM + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(line)), dtype=np.uint64)])
    back = powers(INVERSE, len(line))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[:n])
    # the place in the low bits lets the first of equal hashes win
    bits = np.uint64(max(n, 2).bit_length())
    ranked = (grams >> bits << bits) | np.arange(n, dtype=np.uint64)
    width = size - GRAM + 1
    padded = np.concatenate([ranked, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    low = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.diff(place, prepend=-1) != 0
    first[starts[starts < len(first)]] = True
    whole = np.ones(len(first), bool)      # windows that lie in one part
    for start in starts[1:]:
        whole[start - size + 1:start] = False
    first[1:] |= whole[1:] != whole[:-1]
    begin = np.flatnonzero(first)
    count = np.diff(begin, append=len(first))
    begin, count = begin[whole[begin]], count[whole[begin]]
    before = place[begin] - begin
    text = (sums[begin + count + size - 1] - sums[begin]) * back[begin]
    return grams[place[begin]], mix(text + (before * 1024 + count).astype(np.uint64) * ODD), begin, before, count


def repeated_windows(group: np.ndarray, texts: list[bytes], before: np.ndarray, size: int) -> np.ndarray:
    """Which windows of each text (rows, by distance from its start) also start in another text of its group.

    group: sorted; texts of a group are aligned at their anchor, which `before` bytes precede.
    """
    m = len(texts)
    lengths = np.fromiter(map(len, texts), np.int64, m)
    left = int(before.max())
    shift = left - before
    columns = np.full((m, int((shift + lengths).max())), NONE, np.uint16)
    inside = np.arange(columns.shape[1])
    columns[(inside >= shift[:, None]) & (inside < (shift + lengths)[:, None])] = np.frombuffer(b"".join(texts), np.uint8)
    columns = np.ascontiguousarray(columns.T)
    number = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
    found = np.zeros((m, int(lengths.max()) - size + 1), bool)
    order = np.arange(m)
    same = np.diff(number, prepend=-1) == 0       # whether the text before it in the order is of the same group
    since = np.zeros(m, np.int64)                 # the column from which on a text equals the one before it
    for end, column in enumerate(columns, 1):
        byte = column[order]
        if (byte[1:] != byte[:-1])[same[1:]].any():
            moved = np.argsort(number[order] * 512 + byte, kind="stable")
            came = byte[moved]
            joined = same & (np.diff(came.astype(np.int32), prepend=-1) == 0)
            # what two texts share is the least that any neighbours between their old places share
            at = np.flatnonzero(joined)
            since_new = np.full(m, end, np.int64)
            if len(at):
                spans = np.stack([moved[at - 1] + 1, moved[at] + 1], 1).ravel()
                since_new[at] = np.maximum.reduceat(np.append(since, 0), spans)[::2]
            since, order = since_new, order[moved]
        if end >= size:
            long = same & (since <= end - size)
            long[:-1] |= long[1:] & same[1:] & (since[1:] <= end - size)
            rows = order[long]
            at = end - size - shift[rows]
            fits = (at >= 0) & (at + size <= lengths[rows])
            found[rows[fits], at[fits]] = True
    return found


def _spans(table: pa.Table, size: int) -> pa.RecordBatch:
    """(key, digest, start, stop) of the bytes that repeated windows cover, for texts around whole groups of anchors."""
    group, before, start = (table.column(k).to_numpy() for k in ("anchor", "before", "start"))
    found = repeated_windows(group, table.column("around").to_pylist(), before, size)
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edge == 1)
    _, end = np.nonzero(edge == -1)
    picked = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [table.column("key").combine_chunks().take(picked), table.column("digest").combine_chunks().take(picked),
         pa.array(start[row] + begin), pa.array(start[row] + end - 1 + size)], ["key", "digest", "start", "stop"])


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(anchor, window, key, digest, start) for every window of texts around anchors; window: a hash of its text and its distance to the anchor."""
    for batch in batches:
        for row in range(0, batch.num_rows, 1024):
            part = batch.slice(row, 1024)
            start, before = (part.column(k).to_numpy() for k in ("start", "before"))
            texts = part.column("around").to_pylist()
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            count = lengths - size + 1
            own = np.repeat(np.arange(len(texts)), count)
            inside = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(lengths) - lengths)[own] + inside
            line = np.frombuffer(b"".join(texts), np.uint8)
            sums = np.append(np.uint64(0), np.cumsum((line.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(line)), dtype=np.uint64))
            text = (sums[at + size] - sums[at]) * powers(INVERSE, len(line))[at]
            rows = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [part.column("anchor").take(rows), pa.array(mix(text + (before[own] - inside).astype(np.uint64) * ODD).view(np.int64)),
                 part.column("key").take(rows), part.column("digest").take(rows), pa.array(start[own] + inside)],
                ["anchor", "window", "key", "digest", "start"])


def remove_repeats(docs: DataFrame, size: int = 400, into: str = "repeats", by_word: bool = False) -> DataFrame:
    """Add the struct `into`: kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Texts are taken as UTF-8 bytes. Every byte goes that is covered by a string of `size` bytes which
    also starts anywhere else, in the same text or another; all copies go, and rows that repeat a
    document count as copies. Null texts are empty and stay so. All rows and columns stay; a column
    named `into` is replaced.

    by_word: `size` counts words instead, and white space between words may differ. A passage goes from
    the start of its first word to the end of its last.
    """
    read = _digests if by_word else str.encode
    size *= WORD if by_word else 1
    if size <= GRAM:
        raise ValueError(f"passages must be longer than {GRAM} bytes, or {GRAM // WORD} words")
    docs = docs.drop(into)
    names = {k: free_name(docs, f"_{k}") for k in ("key", "digest", "found")}
    key, digest, marks = names.values()
    first = F.xxhash64("doc_id") if "doc_id" in docs.columns else F.lit(0).cast("long")
    base = docs.withColumn(key, first).withColumn(digest, F.xxhash64(F.coalesce("text", F.lit("")), F.length("text")))

    def find(batches):
        for batch in batches:
            for part in slices(batch):
                texts = [read(t or "") for t in part.column(2).to_pylist()]
                for line, text, begin, offset in segments(texts, size):
                    hashes, around, at, before, count = anchors(line, begin, size)
                    own = np.searchsorted(begin, at, side="right") - 1
                    rows = pa.array(text[own])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), part.column(0).take(rows), part.column(1).take(rows),
                         pa.array((at - begin[own] + offset[own])), pa.array(before.astype(np.int32)), pa.array(count.astype(np.int32)),
                         pa.array(around.view(np.int64))], ["anchor", "key", "digest", "start", "before", "count", "around"])

    def met_again(batches):
        """Places of anchors met again. copied: the text around is met again too; stands: it is to be compared with others."""
        held, copied_before, several_before = None, False, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            anchor, around = table.column("anchor").to_numpy(), table.column("around").to_numpy()
            rows = np.arange(len(anchor))
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new_text = new_anchor | np.append(True, around[1:] != around[:-1])
            first_anchor, first_text = (np.maximum.accumulate(np.where(new, rows, 0)) for new in (new_anchor, new_text))
            several = (first_text > first_anchor) | (several_before & (first_anchor == 0))
            copied = ~new_text
            copied[0] = copied_before
            copied[:-1] |= ~new_text[1:]
            stands = np.append(new_text[1:] & (several[:-1] | ~new_anchor[1:]), False)
            yield from _marked(table, copied, stands, slice(0, -1))
            held, copied_before, several_before = table.slice(len(rows) - 1).to_batches()[0], bool(copied[-1]), bool(several[-1])
        if held is not None:
            yield from _marked(pa.Table.from_batches([held]), np.array([copied_before]), np.array([several_before]), slice(None))

    def _marked(table, copied, stands, part):
        marked = table.append_column("copied", pa.array(copied)).append_column("stands", pa.array(stands))
        keep = copied | stands
        keep[len(keep[part]):] = False
        return marked.filter(pa.array(keep)).to_batches()

    places = "anchor long, key long, digest long, start long, before int, count int, around long"
    repeated = (base.select(key, digest, "text").mapInArrow(find, places)
                .repartition("anchor").sortWithinPartitions("anchor", "around")
                .mapInArrow(met_again, places + ", copied boolean, stands boolean").drop("around").checkpoint())
    whole = repeated.filter("copied").select("key", "digest", "start", (F.col("start") + F.col("count") + (size - 1)).alias("stop"))
    stands = repeated.filter("stands")
    crowded = stands.groupBy("anchor").count().filter(F.col("count") > BLOCK).select("anchor").checkpoint()

    def cut_out(batches):
        for batch in batches:
            for part in slices(batch):
                found = part.column(marks)
                row = np.repeat(np.arange(len(part)), np.diff(found.offsets.to_numpy()))
                anchor, start, before, count = found.flatten().flatten()
                texts = [read(t) for t in part.column("text").to_pylist()]
                around = [texts[i][a:a + n + size - 1] for i, a, n in zip(row.tolist(), start.to_pylist(), count.to_pylist())]
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [anchor, part.column(key).take(rows), part.column(digest).take(rows), start, before, pa.array(around, pa.binary())],
                    ["anchor", "key", "digest", "start", "before", "around"])

    def merge(batches):
        held, n = [], 0
        for table in whole_groups(batches):
            held.append(table)
            n += len(table)
            if n >= BLOCK:
                yield _spans(pa.concat_tables(held), size)
                held, n = [], 0
        if held:
            yield _spans(pa.concat_tables(held), size)

    def texts_around(places):
        by_text = places.groupBy(F.col("key").alias(key), F.col("digest").alias(digest)).agg(
            F.collect_list(F.struct("anchor", "start", "before", "count")).alias(marks))
        # all columns go along, so that the texts are shuffled once for all joins
        return base.join(by_text, [key, digest]).mapInArrow(
            cut_out, "anchor long, key long, digest long, start long, before int, around binary")

    many = not crowded.isEmpty()
    spans = (texts_around(stands.join(F.broadcast(crowded), "anchor", "left_anti") if many else stands)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(merge, "key long, digest long, start long, stop long"))
    if many:
        windows = texts_around(stands.join(F.broadcast(crowded), "anchor", "left_semi")).mapInArrow(
            lambda batches: _windows(batches, size), "anchor long, window long, key long, digest long, start long")
        again = windows.groupBy("anchor", "window").count().filter(F.col("count") > 1).select("anchor", "window")
        spans = spans.unionByName(windows.join(again, ["anchor", "window"]).select(
            "key", "digest", "start", (F.col("start") + size).alias("stop")))
    covered = spans.unionByName(whole).groupBy(F.col("key").alias(key), F.col("digest").alias(digest)).agg(
        F.collect_set(F.struct("start", "stop")).alias(marks))
    joined = base.join(covered, [key, digest], "left").select(*docs.columns, marks)
    return _without_spans(joined, marks, into, by_word)


def _in_text(spans: list[tuple[int, int]], raw: bytes) -> list[tuple[int, int]]:
    """Spans of word digests as spans of the text; of words covered in part, none goes."""
    begin, end, _ = words(raw)
    whole = [(-(-start // WORD), stop // WORD) for start, stop in spans]
    return [(int(begin[a]), int(end[b - 1])) for a, b in whole]


def _without_spans(docs: DataFrame, marks: str, into: str, by_word: bool) -> DataFrame:
    """Replace the column `marks`, spans to remove from the text, by the struct `into`."""
    text, found = docs.columns.index("text"), docs.columns.index(marks)
    kind = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"
    schema = docs.drop(marks).withColumn(into, F.lit(None).cast(kind)).schema

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                made = []
                for value, spans in zip(part.column(text).to_pylist(), part.column(found).to_pylist()):
                    raw = (value or "").encode()
                    kept, at, n = [], 0, 0
                    places = sorted((s["start"], s["stop"]) for s in spans or ())
                    for start, stop in _in_text(places, raw) if by_word and places else places:
                        if start > at or not n:
                            kept.append(raw[at:start])
                            n += 1
                        at = max(at, stop)
                    left = b"".join([*kept, raw[at:]])
                    made.append((left, len(raw), len(raw) - len(left), n))
                columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.binary(), *[pa.int64()] * 3))]
                struct = pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])
                rest = [c for i, c in enumerate(part.columns) if i != found]
                yield pa.RecordBatch.from_arrays([*rest, struct], names=schema.names)

    return docs.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs again from all documents.

    `text` is what is left; a character that was cut through shows as a replacement there, but not in the digest.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = F.col("repeats")
    return remove_repeats(docs).select("doc_id", found.n_bytes.alias("n_bytes"), found.n_removed.alias("n_removed"),
                                       found.n_spans.alias("n_spans"), F.sha2(found.kept, 256).alias("kept_sha256"),
                                       F.make_valid_utf8(found.kept.cast("string")).alias("text"))

"""Packs documents into training sequences without changing their order.

The tokens of a run of documents form one stream, which is cut into windows of at most one sequence.
Dynamic programming chooses the cuts: a window costs its padding, and a cut inside a document costs
more than one between documents, and inside a sentence more still. The cheapest way to reach a cut
comes from the cheapest of all cuts at most one sequence before it, which a monotone queue keeps at
its head, so the whole takes time in proportion to the number of possible cuts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marketmart.llm.bpe import byte_letters
from marketmart.llm.frames import slices

SENTENCE_CUT, CLAUSE_CUT, FREE_CUT = 2, 8, 40   # penalties, in tokens of padding; a cut between documents is free
FREE_STEP = 256                  # a run without a boundary may be cut after every so many tokens
BLOCK_TOKENS = 1 << 20           # the stream is cut in blocks of about this size
KEPT_WORDS = 500_000
# White space as the vocabulary's patterns know it; Arrow's also holds U+001C to U+001F.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = "[\x1c-\x1f]"
MARKS = ".,;:!?|"
BYTE_LETTERS = byte_letters()
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


class Words(dict):
    """Numbers of words between white space, which no token of the vocabulary crosses, and the token ids of each number."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.ends = array("I"), array("q", [0])    # ids of all words, one after the other

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text ends there; null is empty."""
        words = split_words(texts)
        coded = words.flatten().dictionary_encode()
        numbers = self.numbers(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        edges = np.frombuffer(self.ends, np.int64)
        sizes = np.diff(edges)[numbers]
        ends = np.cumsum(np.append(0, sizes))
        places = np.repeat(edges[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        return np.frombuffer(self.ids, np.uint32)[places], ends[np.cumsum(n_words)]

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; new words are learned."""
        if len(self) > KEPT_WORDS:
            self.clear()
        found = list(map(self.get, words))
        if None in found:
            self._learn([word for word, number in zip(words, found) if number is None])
            found = map(self.__getitem__, words)
        return np.fromiter(found, np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        """Add new words. Latin letters with marks after them skip the general pattern."""
        others = []
        for word in words:
            core = word.rstrip(MARKS)
            if core.isalpha() and max(core) < "\u0130":
                core, marks = core.lower(), word[len(core):]
                number = self._number(core)
                if marks:
                    last = self._number(marks)
                    self._add(word, self.ids[self.ends[number]:self.ends[number + 1]] + self.ids[self.ends[last]:self.ends[last + 1]])
                else:
                    self[word] = number
            else:
                others.append(word)
        for start in range(0, len(others), 10_000):
            part = others[start:start + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._add(word, found.ids)

    def _add(self, word: str, ids: Iterable[int]) -> int:
        self.ids.extend(ids)
        self[word] = number = len(self.ends) - 1
        self.ends.append(len(self.ids))
        return number

    def _number(self, part: str) -> int:
        """The number of lower-case letters or marks."""
        number = self.get(part)
        if number is None:
            shown = part if part.isascii() else "".join(map(BYTE_LETTERS.__getitem__, part.encode()))
            number = self._add(part, [t.id for t in self.model.tokenize(shown)])
        return number


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; there may be empty ones at its ends."""
    texts = texts.fill_null("")
    if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
        return pa.array([SPACES.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


@lru_cache(maxsize=2)
def word_table(path: str) -> Words:
    """One table per Python worker, so that later tasks find it filled."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Words(path)


class Stream:
    """The tokens of documents in order, cut into windows of at most `size` tokens block by block."""

    def __init__(self, table: Words, size: int, end: int) -> None:
        self.table, self.size, self.end = table, size, end
        tokens = table.tokenizer.get_vocab(with_added_tokens=True)
        self.penalties = np.full(max(*tokens.values(), end) + 1, -1, np.int32)   # of a cut after each token
        for token, i in tokens.items():
            mark = token.removesuffix("</w>")
            if mark and not mark.strip(".!?,;:|\")"):
                self.penalties[i] = SENTENCE_CUT if set(mark) & set(".!?") else CLAUSE_CUT
        self.docs: list[tuple[int | None, int, np.ndarray]] = []   # doc_id, ids already given out, ids still to come
        self.waiting = 0

    def add(self, doc_ids: list, texts: pa.Array) -> None:
        found, ends = self.table.encode(texts)
        ids = np.insert(found, ends, self.end)
        edges = ends + np.arange(1, len(ends) + 1)
        self.docs += [(doc_id, 0, own) for doc_id, own in zip(doc_ids, np.split(ids, edges[:-1]))]
        self.waiting += len(ids)

    def windows(self, final: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stream, its document starts and the chosen cuts; unless final, the last window is left for later."""
        stream = np.concatenate([ids for _, _, ids in self.docs])
        edges = np.cumsum([0, *(len(ids) for _, _, ids in self.docs)])
        penalty = np.concatenate([[0], self.penalties[stream]])
        penalty[edges] = 0
        places = np.flatnonzero(penalty >= 0)
        gaps = np.flatnonzero(np.diff(places) > FREE_STEP)
        free = [np.arange(places[g] + FREE_STEP, places[g + 1], FREE_STEP) for g in gaps]
        if free:
            penalty[np.concatenate(free)] = FREE_CUT
            places = np.flatnonzero(penalty >= 0)
        cuts = places[best_cuts(places.tolist(), penalty[places].tolist(), self.size)]
        if final:
            left = int(cuts[-1] - cuts[-2])
            parts = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
            if (len(parts) - 1) * FREE_CUT < self.size - left:   # powers of two need no padding
                cuts = np.concatenate([cuts[:-2], cuts[-2] + np.cumsum([0, *parts])])
        elif len(cuts) > 2:
            cuts = cuts[:-1]
        return stream, edges, cuts

    def flush(self, first: int, final: bool, with_ids: bool) -> tuple[int, pa.RecordBatch]:
        """Give out the pieces of all finished windows, numbered from `first` on, and keep the rest."""
        stream, edges, cuts = self.windows(final)
        stop = cuts[-1]
        marks = np.union1d(edges[edges <= stop], cuts)
        begin, end = marks[:-1], marks[1:]
        doc = np.searchsorted(edges, begin, side="right") - 1
        window = np.searchsorted(cuts, begin, side="right") - 1
        before = np.array([given for _, given, _ in self.docs])
        totals = before + np.diff(edges)
        crc = [zlib.crc32(stream[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        ids = pa.ListArray.from_arrays(marks.astype(np.int32), stream[:stop].astype(np.int32)) if with_ids else pa.nulls(len(begin), pa.list_(pa.int32()))
        keys = pa.array([d for d, _, _ in self.docs], pa.int64()).take(pa.array(doc))
        columns = [keys, before[doc] + begin - edges[doc], end - begin, crc, totals[doc], first + window, begin - cuts[window], ids]
        batch = pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
            [part.split()[0] for part in PIECES.split(", ")])
        at = int(np.searchsorted(edges, stop, side="right")) - 1
        rest = self.docs[at:]
        if rest:
            doc_id, given, left = rest[0]
            used = int(stop - edges[at])
            rest[0] = (doc_id, given + used, left[used:])
        self.docs, self.waiting = rest, int(len(stream) - stop)
        return first + len(cuts) - 1, batch


def best_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """Indexes of the cheapest cuts among `places`, the first and last always among them.

    places: rising positions, none more than `size` after the one before. A window costs the padding
    that fills it up to `size` plus the penalty of the cut that ends it.
    """
    n = len(places)
    came = [0] * n
    # cuts that a window may start from, with their position and cost + position; the cheapest is at the head
    queue = deque([(0, places[0], places[0])])
    for i in range(1, n):
        here = places[i]
        while queue[0][1] < here - size:
            queue.popleft()
        came[i] = queue[0][0]
        key = queue[0][2] + size + penalties[i]
        while queue and queue[-1][2] >= key:
            queue.pop()
        queue.append((i, here, key))
    found, i = [n - 1], n - 1
    while i:
        i = came[i]
        found.append(i)
    return found[::-1]


def pack(docs: DataFrame, path: str, size: int = 2048, end: int = 1, with_ids: bool = True) -> DataFrame:
    """Pack texts into sequences of at most `size` tokens; one row per piece of a document.

    docs: doc_id, text (further columns are left out). `path` names the vocabulary file, which every
    executor must be able to open. Each document is its token ids with `end` after them, so a null or
    empty text still has one. Documents keep the order of their partition, which is packed on its own
    in blocks; rows with the same doc_id are separate documents. A sequence_id holds the partition's
    number, so a task that runs again gives the same ones. ids is null unless `with_ids`.
    """
    def run(batches):
        stream = Stream(word_table(path), size, end)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                stream.add(part.column(0).to_pylist(), part.column(1))
                if stream.waiting >= BLOCK_TOKENS:
                    number, found = stream.flush(number, False, with_ids)
                    yield found
        if stream.waiting:
            yield stream.flush(number, True, with_ids)[1]

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a checksum stands for the ids of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, default_vocabulary(), with_ids=False).drop("ids")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

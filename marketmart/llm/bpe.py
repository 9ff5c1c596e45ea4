"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels.

Its arcs are labelled with tokens. It starts with an arc for every byte after every byte. The merge
(a, b) -> ab, a small gadget, takes away the arc b after a and adds the arc ab, which may follow whatever a
could follow then and be followed by whatever b could. Once all merges are applied in order of rank, exactly
one path spells each word: its encoding. All merges are compiled when a vocabulary is loaded; states keep the
arcs that are missing, as ranges, and tokens with the same arcs share a state.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from marketmart.llm.frames import add_struct

# White space as the vocabulary's split pattern knows it; Python's \s also holds U+001C to U+001F.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PLAIN_CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
EXACT_CHUNKS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")
KEPT_CHUNKS = 400_000


class MergeAutomaton:
    """The merges compiled into one table of states and arcs, and the path on which it spells a word.

    After a token, all tokens may follow but those in a few ranges of places. Tokens are placed so that each
    merge closes one range: a token comes right after those that start with it, in order of rank. A merged
    token starts with the ranges that its right part had closed when it was made.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int, int]]) -> None:
        """tokens: ids of all byte strings. merges: (left, right, merged) ids in order of rank."""
        size = max(tokens.values()) + 1
        longer: dict[int, list[tuple[int, int]]] = {}
        for rank, (a, _, ab) in enumerate(merges):
            longer.setdefault(a, []).append((rank, ab))
        self.place, first = self._places(set(tokens.values()) - {ab for _, _, ab in merges}, longer, size)

        gadgets: dict[int, list[tuple[int, int, int]]] = {}
        for rank, (a, b, _) in enumerate(merges):
            later = longer.get(b, [])
            at = bisect_left(later, (rank, -1))
            gadgets.setdefault(a, []).append((rank, first[later[at][1]] if at < len(later) else self.place[b], self.place[b] + 1))

        none = np.zeros((0, 3), np.int64)
        own = {a: np.array(ranges, np.int64) for a, ranges in gadgets.items()}
        closed = {t: own.get(t, none) for t in tokens.values()}
        state = list(range(size))
        spelled = set(tokens.values())
        for rank, (a, b, ab) in enumerate(merges):
            before = closed[a][:np.searchsorted(closed[a][:, 0], rank)]
            place = self.place[b]
            if a not in spelled or b not in spelled or ((before[:, 1] <= place) & (place < before[:, 2])).any():
                spelled.discard(ab)  # its parts never meet
            kept = closed[b][:np.searchsorted(closed[b][:, 0], rank)]
            if ab in own:
                closed[ab] = np.concatenate([kept, own[ab]])
            elif len(kept) == len(closed[b]):
                closed[ab], state[ab] = closed[b], state[b]
            else:
                closed[ab] = kept
        self._store_ranges({t: closed[t] for t in closed if state[t] == t}, np.array(state))
        self._store_letters({label: t for label, t in tokens.items() if t in spelled})

    @staticmethod
    def _places(roots: set[int], longer: dict[int, list[tuple[int, int]]], size: int) -> tuple[list[int], list[int]]:
        """The place of each token, and that of the first token that starts with it."""
        place, first, n = [0] * size, [0] * size, 0
        for root in sorted(roots):
            first[root], open_ = n, [(root, iter(longer.get(root, ())))]
            while open_:
                token, rest = open_[-1]
                _, child = next(rest, (0, None))
                if child is None:
                    place[token], n = n, n + 1
                    open_.pop()
                else:
                    first[child] = n
                    open_.append((child, iter(longer.get(child, ()))))
        return place, first

    def _store_ranges(self, closed: dict[int, np.ndarray], state: np.ndarray) -> None:
        """One array with the starts and ends of the closed ranges of each state, sorted and without those inside others."""
        size = len(state)
        of = np.repeat(np.fromiter(closed, np.int64), [len(r) for r in closed.values()])
        ranges = np.concatenate([np.zeros((0, 3), np.int64), *closed.values()])
        order = np.lexsort((-ranges[:, 2], ranges[:, 1], of))
        of, starts, ends = of[order], ranges[order, 1], ranges[order, 2]
        reach = np.maximum.accumulate(of * (size + 1) + ends)
        outer = np.ones(len(of), bool)
        outer[1:] = of[1:] * (size + 1) + starts[1:] >= reach[:-1]
        self.bounds = array("i", np.column_stack([starts[outer], ends[outer]]).astype(np.int32).tobytes())
        begin = 2 * np.searchsorted(of[outer], np.arange(size + 1))
        self.begin, self.end = begin[state].tolist(), begin[state + 1].tolist()

    def _store_letters(self, spelled: dict[bytes, int]) -> None:
        """Transitions by single bytes: a node is a start of a token, the longest that the bytes read last spell."""
        self.whole, self.steps, nodes = spelled, [{}], {b"": 0}
        for label in spelled:
            node = 0
            for i, byte in enumerate(label, 1):
                if byte not in self.steps[node]:
                    self.steps[node][byte] = nodes[label[:i]] = len(self.steps)
                    self.steps.append({})
                node = self.steps[node][byte]
        if len(self.steps[0]) < 256:
            raise ValueError("each byte must be a token")
        self.back = [0] * len(nodes)  # the node of the longest shorter end of the bytes read
        self.longest = [-1] * len(nodes)  # the longest token at the end of the bytes read
        self.shorter = [-1] * len(self.place)  # the longest token at the end of another
        for label in sorted(nodes, key=len)[1:]:
            node, back = nodes[label], self.back[nodes[label[:-1]]]
            if len(label) > 1:
                while label[-1] not in self.steps[back]:
                    back = self.back[back]
                self.back[node] = self.steps[back][label[-1]]
            self.longest[node] = spelled.get(label, self.longest[self.back[node]])
            if label in spelled:
                self.shorter[spelled[label]] = self.longest[self.back[node]]
        self.size = [0] * len(self.place)
        for label, token in spelled.items():
            self.size[token] = len(label)

    def follows(self, a: int, b: int) -> bool:
        """Whether there is an arc b after a."""
        return not bisect_right(self.bounds, self.place[b], self.begin[a], self.end[a]) & 1

    def encode(self, word: bytes) -> list[int]:
        """Token ids on the one path that spells the word, which is read once from left to right.

        Each start of the word has one path, too. Its last token is the one that may follow the path before it.
        """
        if word in self.whole:
            return [self.whole[word]]
        steps, longest, size, place, bounds, begin, end = self.steps, self.longest, self.size, self.place, self.bounds, self.begin, self.end
        last, node = [0], 0
        for at, byte in enumerate(word, 1):
            while byte not in steps[node]:
                node = self.back[node]
            node = steps[node][byte]
            token = longest[node]
            while size[token] < at:
                before = last[at - size[token]]
                if not bisect_right(bounds, place[token], begin[before], end[before]) & 1:
                    break
                token = self.shorter[token]
            last.append(token)
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= size[last[at]]
        return ids[::-1]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Encoder:
    """Encodes texts with a byte-level vocabulary file of the tokenizers library, and decodes ids."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b) in enumerate(merges)):
            raise ValueError("each token must come from one merge, later than the merges of its parts")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        byte_of = {c: b for b, c in enumerate(letters)}
        labels = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if i not in self.special.values()}
        self.automaton = MergeAutomaton({label: i for i, label in labels.items()}, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self.labels = labels | {i: s.encode() for s, i in self.special.items()}
        self.sizes = np.zeros(max(self.labels) + 1, np.int64)
        self.sizes[list(self.labels)] = [len(x) for x in self.labels.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(self.labels[i] for i in sorted(self.labels)), np.uint8)
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known = Chunks(self)

    def parts(self, chunk: str) -> list[str]:
        """The pre-split words of a chunk. Latin letters with marks after them need no pattern."""
        word = chunk.rstrip(".,;:!?|")
        if word[word[:1] == " ":].isalpha() and max(word) < "\u0250":
            return [word, chunk[len(word):]] if len(word) < len(chunk) else [chunk]
        return [chunk[a:b] for _, (a, b) in self.split.pre_tokenize_str(chunk)]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become their ids. None for null."""
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        out = [np.zeros(0, np.int32)]
        for part in self.cut.split(text or "") if self.cut else [text or ""]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32))
            else:
                chunks = (EXACT_CHUNKS if SEPARATORS.search(part) else PLAIN_CHUNKS).findall(part)
                out.append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, chunks)), np.int32))
        return np.concatenate(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the labels of the ids spell; bytes that are no UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.letters[at].tobytes().decode("utf-8", "replace")


class Chunks(dict):
    """Token ids of chunks of text that no pre-split word crosses, worked out when first met."""

    def __init__(self, coder: Encoder) -> None:
        self.coder = coder

    def __missing__(self, chunk: str) -> tuple[int, ...] | list[int]:
        parts = self.coder.parts(chunk)
        if len(parts) == 1:
            ids = self.coder.automaton.encode(chunk.encode())
        else:
            ids = [i for part in parts for i in self.get(part) or self.coder.automaton.encode(part.encode())]
        if len(chunk) < 100:
            self[chunk] = ids = tuple(ids)
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its tables filled."""
    return Encoder(path)


def encode(docs: DataFrame, path: str, into: str = "bpe") -> DataFrame:
    """Add the struct `into`: ids, the token ids of the text, and decoded, the text they spell.

    `path` names the vocabulary file, which every executor must be able to open. A null or empty text
    has no ids. All rows and columns stay; a column named `into` is replaced.
    """
    def make():
        coder = encoder(path)

        def work(texts):
            ids = [coder.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])),
                    pa.array(map(coder.decode, ids), pa.string())]
        return work

    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return add_struct(docs, "text", into, fields, make)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; the digests let stored results be compared without the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode(docs, path).select(
        "doc_id", F.size("bpe.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("bpe.decoded").cast("binary"), 256).alias("decoded_sha256"))

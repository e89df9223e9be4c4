"""Byte-level BPE, encoded by replaying the merges over all words of a batch at once.

The distinct words of a batch are laid out as one chain of byte tokens.  An inverted index leads from
each mergeable pair to the places where it stands.  The merges are then applied in the order of their
rank, each at all its places, and only the pairs next to a merged one are looked up anew.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.columns import text_or_empty

#: The split pattern published with the GPT-2 vocabulary and kept by its multilingual relatives.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An encoder forgets its known words when it holds this many.
WORDS_KEPT = 600_000
#: Merges are replayed over so many new words together; their index takes about 700 bytes a word.
WORDS_AT_ONCE = 120_000
#: Texts are split into words in parts of about so many characters, to bound the memory for the words.
CHARACTERS_AT_ONCE = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which token two neighbouring tokens merge into; a token is named by its rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = ((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.keys, self.made = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or -1; a token of -1 merges with nothing."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.made[at], -1)


def replay(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words end to end, and how many each word has."""
    whole = np.array([merges.ranks.get(w, -1) for w in words], np.int64)
    parts = [w if rank < 0 else b"\0" for w, rank in zip(words, whole)]  # a word that is a token stays one
    sizes = np.array([len(p) for p in parts], np.int64)
    first = np.cumsum(sizes) - sizes
    n = int(sizes.sum())
    tokens = np.append(merges.bytes[np.frombuffer(b"".join(parts), np.uint8)], -1)
    tokens[first[whole >= 0]] = whole[whole >= 0]
    # Place n stands for the end of a word, on either side.
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[(first + sizes - 1)[sizes > 0]] = n
    before[first[sizes > 0]] = n
    after[n] = n

    # The inverted index: the places of each pair, by the token it merges into.
    made = merges(tokens[:n], tokens[after[:n]])
    made[first[whole >= 0]] = -1
    order = np.argsort(made, kind="stable")
    ranks, starts = np.unique(made[order], return_index=True)
    places = {r: [p] for r, p in zip(ranks.tolist(), np.split(order, starts[1:])) if r >= 0}
    todo = list(places)
    heapify(todo)
    here = np.zeros(n + 1, bool)
    while todo:
        rank = heappop(todo)
        at = np.sort(np.concatenate(places.pop(rank)))
        at = at[np.append(True, at[1:] != at[:-1])]
        at = at[merges(tokens[at], tokens[after[at]]) == rank]  # an earlier merge may have taken part of the pair
        gone = after[at]
        here[at] = True
        overlap = here[gone].any()
        here[at] = False
        if overlap:
            free, taken = [], set()
            for i, j in zip(at.tolist(), gone.tolist()):  # pairs that overlap merge from the left
                if i not in taken:
                    free.append(i)
                    taken.add(j)
            at = np.array(free)
            gone = after[at]
        tokens[at], tokens[gone] = rank, -1
        after[at] = after[gone]
        before[after[at]] = at
        lefts = np.concatenate([before[at], at])
        made = merges(tokens[lefts], tokens[after[lefts]])
        order = np.argsort(made)
        made, lefts = made[order], lefts[order]
        starts = np.flatnonzero(np.append(True, made[1:] != made[:-1])[: len(made)])
        for new, i, j in zip(made[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(made)]):
            if new >= 0:
                if new not in places:
                    places[new] = []
                    heappush(todo, new)
                places[new].append(lefts[i:j])
    left = tokens[:n] >= 0
    counts = np.concatenate([[0], np.cumsum(left)])
    return tokens[:n][left].astype(np.int32), counts[first + sizes] - counts[first]


class Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def gathered(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `values[ends[k]:ends[k + 1]]` for each k in `picks`, end to end, and where each ends."""
    sizes = ends[picks + 1] - ends[picks]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(ends[picks] - out[:-1], sizes)], out


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.merges, self.pattern = Merges(ranks), regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.known = Words()
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: Iterable[str]) -> pa.ListArray:
        if len(self.known) > WORDS_KEPT:
            self.forget()
        old, parts, part, size = len(self.known), [], [], 0
        for text in chain(texts, [None]):
            if text is not None:
                part.append(self.pattern.findall(text))
                size += len(text)
            if size >= CHARACTERS_AT_ONCE or text is None:
                numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(part)), np.int32)
                parts.append((numbers, np.cumsum([0, *map(len, part)])))
                part, size = [], 0
        new = islice(self.known, old, None)
        while words := [w.encode() for w in islice(new, WORDS_AT_ONCE)]:
            ids, counts = replay(words, self.merges)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        found, sizes = [], [[0]]
        for numbers, texts_at in parts:
            ids, ends = gathered(self.ids, self.ends, numbers)
            found.append(ids)
            sizes.append(np.diff(ends[texts_at]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))


def encoded(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """`docs` with the token ids of each whole text; a null text has none.

    Each match of `pattern` is encoded by itself, and strings that look like special tokens are
    ordinary text.  The ranks are as large as the vocabulary, whatever the size of `docs`.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks, "pattern": pattern})

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        # Kept with the worker's copy of the ranks, the encoder serves all its tasks and meets most words once.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["ranks"], shared.value["pattern"])
        return shared.value["encoder"](t.as_py() for t in texts)

    return docs.withColumn(ids_col, encode(text_or_empty(docs, text_col)))


def decoder(docs: DataFrame, ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """A column function from token ids to the bytes they stand for; null stands for none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = {rank: token for token, rank in shared.value.items()}
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
        starts = [0, *ends[:-1]]
        return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(starts, ends)], pa.binary())

    # Applied to the encoder's result itself, the function would make Spark encode the text once more for it.
    return lambda ids_col: decode(F.coalesce(F.col(ids_col), F.array().cast("array<int>")))


def ids_digest(ids: Column) -> Column:
    """The SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)

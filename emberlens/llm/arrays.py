"""Words and characters of many texts at once, as NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A byte that no UTF-8 text contains; it stands before and after each text of a stream.
EDGE = 255
PART_BYTES = 2_000_000
#: A model looks up so many n-grams together, as each takes about 100 bytes meanwhile.
SCORED_AT_ONCE = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about `size` bytes and where each begins; a longer text is a slice of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text begins (and in all)."""
    solid = np.append(~BLANK[data], False)
    opens = np.append(True, ~solid[:-1])
    opens[offsets] = True
    closes = np.append(opens[1:], True)
    starts = np.flatnonzero(solid & opens)
    return starts, np.flatnonzero(solid & (closes | ~np.append(solid[1:], False))) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its bytes' numbers times powers of an odd constant."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(data), _MIX))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * powers))
    back = np.cumprod(np.full(len(data), np.uint64(pow(int(_MIX), -1, 2**64))))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbouring words; those that reach past the end of a text are for the caller to leave out."""
    out = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        out = mixed(out * _MIX + hashes[k : len(out) + k])
    return out


def stream(texts: pa.Array, context: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, a space after each, every text between `context` edges and one more.

    Returns the bytes and, for each text, the places of its edges.
    """
    edge = pa.scalar(bytes([EDGE]) * context, pa.large_binary())
    joined = pc.binary_join_element_wise(edge, texts.cast(pa.large_binary()), pa.scalar(bytes([32, EDGE]), pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    data, _ = raw(joined)
    blank = BLANK[data]
    data = data[~blank | ~np.append(False, blank[:-1])]
    blank = BLANK[data]
    after_edge = np.append(True, data[:-1] == EDGE)
    data = np.where(blank, np.uint8(32), LOWER[data] if lower else data)[~(blank & after_edge)]
    return data, np.flatnonzero(data == EDGE).reshape(-1, context + 1)


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """For each byte, the number made of it and the `size - 1` bytes before it; the first few have none."""
    out = data[size - 1 :].astype(np.int64)
    for k in range(1, size):
        out |= data[size - 1 - k : len(data) - k].astype(np.int64) << (8 * k)
    return out


class SortedHashes:
    """Finds the value of a number in an array of hashes, sorted and entered by its leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = keys.astype(np.uint64) * _MIX  # one to one, so equal hashes are equal keys
        order = np.argsort(hashes)
        self.values = values[order]
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        bits = max(1, int(np.ceil(np.log2(len(keys) + 1))) + 1)
        self.shift = np.uint64(64 - bits)
        self.start = np.searchsorted(self.hashes[:-1], np.arange(2**bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's value, or -1."""
        hashes = keys.astype(np.uint64) * _MIX
        at = self.start[hashes >> self.shift]
        short = np.flatnonzero(self.hashes[at] < hashes)
        while len(short):
            at[short] += 1
            short = short[self.hashes[at[short]] < hashes[short]]
        return np.where((self.hashes[at] == hashes) & (at < len(self.values)), at, -1)


class Backoff:
    """A character model: probabilities of known n-grams, and weights for falling back to shorter ones."""

    def __init__(self) -> None:
        self.levels: list[tuple[SortedHashes, SortedHashes]] = []

    def add(self, keys: np.ndarray, logs: np.ndarray, contexts: np.ndarray, weights: np.ndarray) -> None:
        """The next longer n-grams with their log10 probabilities, and the log10 weights of their contexts."""
        self.levels.append((SortedHashes(keys, logs), SortedHashes(contexts, weights)))

    def score(self, keys: np.ndarray, tag: np.ndarray | int = 0) -> np.ndarray:
        """The log10 probability of the last byte of each n-gram after the others.  `tag` is a key's part above the n-gram."""
        out = np.empty(len(keys))
        for i in range(0, len(keys), SCORED_AT_ONCE):
            here = slice(i, i + SCORED_AT_ONCE)
            out[here] = self._scored(keys[here], tag[here] if isinstance(tag, np.ndarray) else tag)
        return out

    def _scored(self, keys: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for size in range(len(self.levels), 0, -1):
            found, contexts = self.levels[size - 1]
            key = (keys & ((1 << 8 * size) - 1)) | tag
            at = found.find(key)
            hit = at >= 0
            out[left[hit]] += found.values[at[hit]]
            left, keys, key = left[~hit], keys[~hit], key[~hit]
            tag = tag[~hit] if isinstance(tag, np.ndarray) else tag
            at = contexts.find(key >> 8)
            out[left] += np.where(at >= 0, contexts.values[at], 0.0)
        out[left] += np.log10(1 / 256)
        return out


def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge arrays of keys and counts into one of distinct keys."""
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, counts = map(np.concatenate, zip(*found))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts

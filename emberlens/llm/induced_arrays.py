"""Suffix arrays by induced sorting, with NumPy: whole buckets of suffixes are placed at a time."""

from __future__ import annotations

import numpy as np

#: Bytes of text are shifted up by two: 0 ends the whole array, 1 ends each text in it.
SHIFT = 2
#: The least number that fills 1 to 8 bytes.
BYTE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts end to end with their end marks, and where each begins."""
    data = np.frombuffer(b"\xff".join([*texts, b"\xff"]), np.uint8)  # no UTF-8 text holds this byte
    data = np.where(data == 255, np.uint8(1), data + np.uint8(SHIFT))
    data[-1] = 0
    return data, np.append(0, np.cumsum([len(t) + 1 for t in texts]))[:-1]


class SuffixArray:
    """The suffixes of `data`, in order of their first `depth` bytes at least."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.data, self.size = data, len(data)
        step = np.sign(np.diff(data.astype(np.int16)))
        following = np.minimum.accumulate(np.where(step != 0, np.arange(self.size - 1, dtype=np.int32), np.int32(self.size))[::-1])[::-1]
        #: Whether a suffix is smaller than the next one; the last is.
        self.small = np.append(step[following] > 0, True)
        #: A leftmost smaller one follows a larger one.
        self.leftmost = np.flatnonzero(self.small[1:] & ~self.small[:-1]).astype(np.int32) + 1
        counts = np.bincount(data, minlength=256)
        self.bucket = np.append(0, np.cumsum(counts))
        self.border = self.bucket[1:] - np.bincount(data[self.small], minlength=256)  # in a bucket, larger ones come first
        self.byte_and_kind = data.astype(np.uint16) | self.small.astype(np.uint16) << np.uint16(8)
        padded = np.append(data, np.zeros(8, np.uint8))
        self.words = np.zeros(self.size, np.uint64)
        for k in range(8):
            self.words |= padded[k : k + self.size].astype(np.uint64) << np.uint64(56 - 8 * k)
        self.order = self.induced(self.sorted_leftmost(depth))

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
        """How many bytes two different suffixes share at their start, up to a limit."""
        out = np.broadcast_to(np.asarray(limit, np.int32), a.shape).copy()
        left, at = np.arange(len(a)), 0
        while len(left):
            differ = self.words[a[left] + at] ^ self.words[b[left] + at]  # no suffix ends before they differ
            done = differ != 0
            equal = 8 - np.searchsorted(BYTE_VALUES, differ[done], "right")
            out[left[done]] = np.minimum(out[left[done]], at + equal)
            at += 8
            left = left[~done]
            left = left[out[left] > at]
        return out

    def sorted_leftmost(self, depth: int) -> np.ndarray:
        """Sort the leftmost smaller suffixes.

        First their substrings, up to the byte where the next one begins, are sorted and named; long ones are
        cut every seven bytes.  Then three neighbouring names at a time are sorted and named again, until a
        name stands for `depth` bytes.
        """
        gaps = np.diff(np.append(self.leftmost, np.int32(self.size - 1)))
        pieces = np.maximum(1, -(-gaps // 7))
        within = np.arange(pieces.sum(), dtype=np.int32) - np.repeat(np.cumsum(pieces) - pieces, pieces).astype(np.int32)
        cuts = np.repeat(self.leftmost, pieces) + 7 * within
        left = np.minimum(np.repeat(gaps, pieces) - 7 * within, 7)
        # Where one substring ends, a longer one with the same bytes goes on with a larger suffix, so it comes first.
        rest = np.array([(1 << 8 * max(0, 7 - n)) - 1 for n in range(8)], np.uint64)
        names = self.words[cuts] & ~np.uint64(255) | np.where(left < 7, rest[left], np.uint64(0))
        count, reach = len(cuts), 1
        ways = 3 if count < 2**21 - 1 else 2
        while True:
            order = np.argsort(names)
            in_order = names[order]
            names = np.empty(count, np.int64)
            names[order] = np.append(1, 1 + np.cumsum(in_order[1:] != in_order[:-1]))[:count]
            if not count or names[order[-1]] == count or np.all(cuts[reach:] - cuts[: max(0, count - reach)] >= depth):
                return cuts[order[within[order] == 0]]
            padded = np.append(names, np.zeros((ways - 1) * reach, np.int64))
            for k in range(1, ways):
                names = names * (count + 1) + padded[k * reach : k * reach + count]
            reach *= ways

    def induced(self, leftmost: np.ndarray) -> np.ndarray:
        """Sort all suffixes from the leftmost smaller ones: each puts the one before it into its bucket."""
        out = np.full(self.size, -1, np.int32)
        edges = np.searchsorted(self.data[leftmost], np.arange(257))
        free = self.bucket[:-1].copy()

        def place(found: np.ndarray, larger: bool) -> None:
            before = found[found > 0] - 1
            byte = self.byte_and_kind[before]
            wanted = byte < 256 if larger else byte > 255
            before, byte = before[wanted], byte[wanted].astype(np.uint8)
            if not len(before):
                return
            by_byte = np.argsort(byte, kind="stable")
            before, byte = before[by_byte], byte[by_byte]
            counts = np.bincount(byte, minlength=256)
            at = np.arange(len(before)) - (np.cumsum(counts) - counts)[byte]
            out[free[byte] + at if larger else free[byte] - 1 - at] = before
            free[:] += counts if larger else -counts

        for c in range(256):
            done = self.bucket[c]
            while done < free[c]:
                done, start = free[c], done
                place(out[start:done], True)
            place(leftmost[edges[c] : edges[c + 1]], True)
        free = self.bucket[1:].copy()
        for c in range(255, -1, -1):
            done = self.bucket[c + 1]
            while done > free[c]:
                done, stop = free[c], done
                place(out[done:stop][::-1], False)
            place(out[self.bucket[c] : self.border[c]][::-1], False)
        out[0] = self.size - 1  # nothing follows the end, so nothing has placed it
        return out

    def repeated(self, length: int, longest: int) -> np.ndarray:
        """Whether the `length` bytes from each position also begin anywhere else; texts have up to `longest` bytes.

        Common prefixes are taken in the order of the text: if a suffix and the one sorted before it are the
        next ones of a pair just seen, they share one byte less, and only the others are compared.
        """
        before = np.full(self.size, -1, np.int32)
        before[self.order[1:]] = self.order[:-1]
        inside = (self.data[:-1] >= SHIFT) & (before[:-1] >= 0)  # not the first byte of a text
        follows = np.append(False, (before[1:] == before[:-1] + 1) & inside & (self.data[:-1] == self.data[np.maximum(before[:-1], 0)]))
        fresh = np.flatnonzero(~follows & (before >= 0))
        shared = np.full(self.size, 0, np.int32)
        shared[fresh] = self.common(fresh, before[fresh], longest)
        last = np.maximum.accumulate(np.where(follows, 0, np.arange(self.size)))
        found = shared[last] - (np.arange(self.size) - last) >= length
        found[before[found]] = True
        return found

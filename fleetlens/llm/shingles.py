"""Hashed word shingles of many texts at once, computed on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: bounds the working arrays, whatever the batch size.
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACES = [0x20, *range(0x09, 0x0E)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, so that what is made from a batch stays small whatever the size of its texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def byte_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, and each text's bounds in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BYTES_AT_ONCE, "right")) - 1)
        end = min(end, len(texts))
        yield data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


class Shingler:
    """Turns texts into sets of hashed shingles of ``width`` lower-cased words.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return; only A-Z are lower-cased.  A text of fewer words
    has one shingle, its whole sequence; one without words has none.
    """

    def __init__(self, width: int = 5):
        self.width = width
        values = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
        values[65:91] = values[97:123]
        self.values = values
        self.is_word = np.ones(256, bool)
        self.is_word[SPACES] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, BYTES_AT_ONCE + 1)
            inverse = np.uint64(pow(int(FACTOR), -1, 2**64))
            for name, base in (("powers", FACTOR), ("inverses", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, and each text's bounds among the words."""
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
        inside = self.is_word[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        before = np.concatenate([[False], inside[:-1]])
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        after = np.concatenate([inside[1:], [False]])
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self._grow(len(data) + 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum(self.values[data] * self.powers[: len(data)], dtype=np.uint64)])
        hashes = (total[ends] - total[starts]) * self.inverses[starts]
        return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text its sorted distinct shingle hashes."""
        for data, bounds in byte_runs(texts):
            words, at = self.words(data, bounds)
            joined = self._joined(words, self.width) if len(words) >= self.width else words[:0]
            for start, end in zip(at[:-1], at[1:], strict=True):
                if end - start >= self.width:
                    yield np.unique(joined[start : end - self.width + 1])
                elif end > start:
                    yield self._joined(words[start:end], int(end - start))
                else:
                    yield words[:0]

    @staticmethod
    def _joined(words: np.ndarray, width: int) -> np.ndarray:
        n = len(words) - width + 1
        out = np.full(n, width, np.uint64)
        for k in range(width):
            out = mixed(out * FACTOR + words[k : k + n])
        return out

"""Words and word-shingle hashes of many texts at once, as numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The five constants of the XXH64 algorithm.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
BYTES_AT_ONCE = 1 << 21


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cuts a column into runs of rows of about ``BYTES_AT_ONCE`` bytes.

    Yields first row, end row, the rows' UTF-8 texts joined by newlines, and
    where each text starts. Nulls read as empty. A longer text is a run alone.
    """
    rows: list[bytes] = []
    first = size = 0
    for i, value in enumerate(texts):
        text = (value.as_py() or "").encode("utf-8", "replace")
        if rows and size + len(text) > BYTES_AT_ONCE:
            yield _joined(first, rows, lower)
            first, rows, size = i, [], 0
        rows.append(text)
        size += len(text) + 1
    if rows:
        yield _joined(first, rows, lower)


def _joined(first: int, rows: list[bytes], lower: bool) -> tuple[int, int, bytes, np.ndarray]:
    joined = b"\n".join(rows) + b"\n"
    starts = np.cumsum([0, *(len(r) + 1 for r in rows[:-1])])
    return first, first + len(rows), joined.lower() if lower else joined, starts


def single_spaced(joined: bytes, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with one space between words; each word's start and end there; words per text."""
    raw = np.frombuffer(joined, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = space.copy()
    begins[1:] = space[:-1] & ~space[1:]
    begins[0] = not space[0]
    per_text = np.diff(np.searchsorted(np.flatnonzero(begins), np.append(text_starts, len(raw))))
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[0] = not space[0]
    tight = np.where(space[keep], np.uint8(32), raw[keep])
    ends = np.flatnonzero(tight == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    return tight, starts, ends, per_text


def _rotl(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every slice ``data[start:end]``, computed for all slices together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    four = np.ndarray((len(data) + 1,), "<u4", padded, strides=(1,))
    seed64, at, size = np.uint64(seed), starts.astype(np.int64), (ends - starts).astype(np.int64)
    with np.errstate(over="ignore"):
        lane = lambda acc, value: _rotl(acc + value * P2, 31) * P1
        h = np.full(len(at), seed64 + P5)
        long = np.flatnonzero(size >= 32)
        if len(long):
            acc = [np.full(len(long), s) for s in (seed64 + P1 + P2, seed64 + P2, seed64, seed64 - P1)]
            left, left_at, todo = size[long] // 32, at[long].copy(), np.arange(len(long))
            while len(todo):
                for k in range(4):
                    acc[k][todo] = lane(acc[k][todo], eight[left_at[todo] + 8 * k])
                left_at[todo] += 32
                left[todo] -= 1
                todo = todo[left[todo] > 0]
            mixed = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
            for k in range(4):
                mixed = (mixed ^ lane(np.uint64(0), acc[k])) * P1 + P4
            h[long] = mixed
            at[long] = left_at
        h += size.astype(np.uint64)
        rest = size % 32
        for k in range(3):
            todo = np.flatnonzero(rest >= 8)
            h[todo] = _rotl(h[todo] ^ lane(np.uint64(0), eight[at[todo]]), 27) * P1 + P4
            at[todo] += 8
            rest[todo] -= 8
        todo = np.flatnonzero(rest >= 4)
        h[todo] = _rotl(h[todo] ^ (four[at[todo]].astype(np.uint64) * P1), 23) * P2 + P3
        at[todo] += 4
        rest[todo] -= 4
        for k in range(3):
            todo = np.flatnonzero(rest > 0)
            h[todo] = _rotl(h[todo] ^ (data[at[todo]].astype(np.uint64) * P5), 11) * P1
            at[todo] += 1
            rest[todo] -= 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))

"""Words of many texts at once, as 64-bit hashes, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BREAK = 0xFF  # never part of UTF-8 text
SPACES = bytes([*range(0x09, 0x0E), 0x20])
_STEP = 0x9E3779B97F4A7C15
PIECE_BYTES = 2_000_000


def byte_table(breaks: bytes) -> bytes:
    """For bytes.translate: lower-cases A-Z and turns ``breaks`` into BREAK."""
    return bytes(BREAK if b in breaks else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_STEP, 1)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), 1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's step and of its inverse, kept between calls."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_STEP, n), _powers(pow(_STEP, -1, 1 << 64), n)
    return _UP[:n], _DOWN[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any part of them can be used alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of value times step power, from which any stretch's hash follows."""
    up, _ = powers(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of the values behind ``sums``."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The translated bytes, and each word's text number, start and end in them."""
    data = np.frombuffer(b"\xff" + b"\xff".join(t.translate(table) for t in texts) + b"\xff", np.uint8)
    inside = data != BREAK
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return data, np.searchsorted(text_ends, starts, side="right"), starts, ends


def word_hashes(texts: list[bytes], table: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece by piece, each word's hash and the number of its text. Bounds memory by bytes, not by texts."""
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= PIECE_BYTES):
            size += len(texts[upto])
            upto += 1
        data, owner, starts, ends = word_spans(texts[at:upto], table)
        yield stretch_hashes(prefix_sums(data), starts, ends), owner + at
        at = upto

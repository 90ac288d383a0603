"""Sorted whole numbers in little space, with direct access."""

from __future__ import annotations

import numpy as np
import zstandard


class EliasFano:
    """A sorted list of unsigned 64-bit numbers in Elias-Fano form.

    The low bytes of each number lie in a plain array.  The rest grows slowly
    from one number to the next and is kept in unary, as one bit per number
    and one per step, about two bits each.
    """

    def __init__(self, size: int, low: np.ndarray, steps: np.ndarray):
        self.size, self.low, self.steps = size, low, steps
        self.ones = np.flatnonzero(np.unpackbits(steps))[:size]

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        """Encode as arrays of bytes: a header with the number of values and of low bytes, low bytes, unary steps."""
        values = values.astype(np.uint64)
        spread = int(values[-1]) // len(values) if len(values) else 0
        width = -(-spread.bit_length() // 8)
        low = values[:, None].view(np.uint8).reshape(-1, 8)[:, :width]
        high = _shifted(values, 8 * width).astype(np.int64)
        bits = np.zeros(len(values) + int(high[-1]) + 1 if len(values) else 0, np.uint8)
        bits[high + np.arange(len(values))] = 1
        return [np.array([len(values), width], "<u8").view(np.uint8), np.ascontiguousarray(low).ravel(), np.packbits(bits)]

    @classmethod
    def open(cls, header: np.ndarray, low: np.ndarray, steps: np.ndarray) -> EliasFano:
        size, width = (int(x) for x in header.view("<u8"))
        return cls(size, low.reshape(size, width), steps)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        found = np.zeros((len(places), 8), np.uint8)
        width = self.low.shape[1]
        found[:, :width] = self.low[places]
        high = (self.ones[places] - places).astype(np.uint64)
        return found.view("<u8").ravel() + (high << np.uint64(8 * width) if width < 8 else np.uint64(0))

    def successor(self, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Place of the first number >= wanted between two places, for many searches at once; ``end`` if none is."""
        first, end = first.copy(), end.copy()
        active = np.flatnonzero(first < end)
        while len(active):
            middle = (first[active] + end[active]) // 2
            below = self.at(middle) < wanted[active]
            first[active[below]] = middle[below] + 1
            end[active[~below]] = middle[~below]
            active = active[first[active] < end[active]]
        return first


def _shifted(values: np.ndarray, bits: int) -> np.ndarray:
    return values >> np.uint64(bits) if bits < 64 else np.zeros_like(values)


def pack_arrays(arrays: list[np.ndarray]) -> bytes:
    """Byte arrays one after another, behind their lengths."""
    lengths = np.array([len(arrays), *map(len, arrays)], "<u8")
    return lengths.tobytes() + b"".join(array.tobytes() for array in arrays)


def open_arrays(data: np.ndarray) -> list[np.ndarray]:
    """Views of the arrays in packed data, which may be a memory-mapped file."""
    count = int(data[:8].view("<u8")[0])
    ends = 8 * (count + 1) + np.cumsum(data[8:8 * (count + 1)].view("<u8").astype(np.int64))
    return [data[start:end] for start, end in zip([8 * (count + 1), *ends[:-1]], ends, strict=True)]


def squeeze(values: np.ndarray) -> bytes:
    """Compress numbers, with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def expand(data: bytes, kind: str) -> np.ndarray:
    """The numbers of a squeezed array of a kind."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Compress ascending numbers as their differences."""
    return squeeze(np.diff(values.astype("<u8"), prepend=np.uint64(0)))


def expand_sorted(data: bytes) -> np.ndarray:
    """The numbers of a list from ``squeeze_sorted``."""
    return np.cumsum(expand(data, "<u8"), dtype=np.uint64)

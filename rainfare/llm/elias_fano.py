"""Elias-Fano encoding of a non-decreasing sequence, with fast random access.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each are bit-packed. The high bits are
stored in unary: value ``i`` sets bit ``high + i`` of a second bit vector. This takes under
``2 + log2(u / n)`` bits per value, within about half a bit of the minimum. The position of every
256th set bit is sampled, so *select* (finding the ``i``-th set bit) can start scanning nearby.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
# Header fields: value count, low bits per value, and size of the high bit vector in bytes.
_HEADER = "<IBI"
_MAX_VALUES = 2**30


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence of unsigned 64-bit integers."""

    count: int
    low_width: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode up to 2**30 non-decreasing values."""
        values, count = np.asarray(values).astype("<u8"), len(values)
        if count > _MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease, nor number over 2**30")
        width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        value_bytes = values.view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_positions.max(initial=-1) + 1, bool)
        highs[set_positions] = True
        bit_vectors = (
            np.packbits(bits, axis=None, bitorder="little") for bits in (lows, highs)
        )
        return cls(
            count, width, set_positions[::_SAMPLE_STEP].astype("<u4"), *bit_vectors
        )

    @classmethod
    def read(cls, buffer: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence at ``offset`` without copying; return it and its end offset."""
        count, width, high_bytes = struct.unpack_from(_HEADER, buffer, offset)
        sizes = (-(-count // _SAMPLE_STEP), -(-count * width // 8), high_bytes)
        arrays = []
        offset = offset + struct.calcsize(_HEADER)
        for dtype, size in zip(("<u4", "u1", "u1"), sizes):
            arrays.append(np.frombuffer(buffer, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, width, *arrays), offset

    def __bytes__(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.highs))
        return header + b"".join(
            array.tobytes() for array in (self.samples, self.lows, self.highs)
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the bits around them."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is not a range of {self.count} values")
        if start == stop:
            return np.zeros(0, np.uint64)
        (start_sample, skip), count = divmod(start, _SAMPLE_STEP), stop - start
        stop_sample = -(-stop // _SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                skip : skip + count
            ]
        )
        highs = (set_positions - np.arange(start, stop)).astype(np.uint64)

        width = self.low_width
        lows = np.zeros((count, 64), np.uint8)
        lows[:, :width] = _unpack_bits(self.lows, start * width, stop * width).reshape(
            count, width
        )
        lows = np.packbits(lows, axis=None, bitorder="little").view("<u8")
        return highs << np.uint64(width) | lows


def _unpack_bits(bit_vector: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(bit_vector[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]

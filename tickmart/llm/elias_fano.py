"""Elias-Fano encoding of sorted integers, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are
bit-packed. The high bits are stored in unary: value ``i`` sets bit ``i + (value >> low_bits)`` of a
second bit vector. Decoding it is a *select* query: finding that vector's ``i``-th set bit. The
position of every 256th set bit is sampled, so a select scans only a few bytes. See Vigna,
"Quasi-Succinct Indices" (2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

ONES_PER_SAMPLE = 256

# Header fields: value count, low bits per value, and size of the upper bit vector in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode up to a billion sorted integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must be sorted")
        count = len(values)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        all_bits = _unpack_bits(values.astype("<u8").view(np.uint8)).reshape(count, 64)
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        unary = np.zeros(set_bits.max(initial=-1) + 1, np.uint8)
        unary[set_bits] = 1
        samples = set_bits[::ONES_PER_SAMPLE].astype("<u4")
        return cls(
            count,
            low_bits,
            _pack_bits(all_bits[:, :low_bits]),
            _pack_bits(unary),
            samples,
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise one sequence, leaving the stream positioned just after it."""
        count, low_bits, upper_size = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lower = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        upper = np.frombuffer(stream.read(upper_size), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-count // ONES_PER_SAMPLE)), "<u4")
        return cls(count, low_bits, lower, upper, samples)

    def to_bytes(self) -> bytes:
        """Serialise the sequence to bytes."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.upper))
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} numbers")
        if start == stop:
            return np.zeros(0, np.uint64)
        high = self._places_of_ones(start, stop) - np.arange(start, stop)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | self._low_parts(
            start, stop
        )

    def _places_of_ones(self, start: int, stop: int) -> np.ndarray:
        start_sample, offset = divmod(start, ONES_PER_SAMPLE)
        end_sample = -(-stop // ONES_PER_SAMPLE)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        set_bits = np.flatnonzero(_read_bits(self.upper, start_bit, end_bit))
        return start_bit + set_bits[offset : offset + stop - start]

    def _low_parts(self, start: int, stop: int) -> np.ndarray:
        bits = np.zeros((stop - start, 64), np.uint8)
        stored_bits = _read_bits(
            self.lower, start * self.low_bits, stop * self.low_bits
        )
        bits[:, : self.low_bits] = stored_bits.reshape(stop - start, self.low_bits)
        return _pack_bits(bits).view("<u8")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little")


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


def _read_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return _unpack_bits(packed[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]

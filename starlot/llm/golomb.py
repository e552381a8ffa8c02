"""Golomb coding of a sorted set of hashes, with a power-of-two divisor (Rice, 1979).

The gaps between n hashes in a universe of size u are approximately geometric, so each takes about log2(u / n) + 1.5
bits. All remainders are stored before all unary quotients, which takes no extra space and allows vectorized decoding.
"""

from __future__ import annotations

from math import log

import numpy as np


def encode(sorted_values: np.ndarray, universe_size: int) -> bytes:
    """Encode a non-empty, strictly increasing array of integers in ``[0, universe_size)``."""
    width = _remainder_bits(len(sorted_values), universe_size)
    gaps = np.diff(sorted_values, prepend=-1) - 1
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((gaps >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(data: bytes, count: int, universe_size: int) -> np.ndarray:
    """Decode the ``count`` integers in the output of ``encode``."""
    width = _remainder_bits(count, universe_size)
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders + 1) - 1


def _remainder_bits(count: int, universe_size: int) -> int:
    return max(round(log(log(2) * universe_size / count, 2)), 0)

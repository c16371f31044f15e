"""Hashes of the words and word windows of many texts at once.

Texts arrive in tasks as Arrow string columns. Their UTF-8 bytes are read in
place, in blocks of whole texts, so memory stays bounded by the block size or
by the longest single text. Equal words have equal 64-bit hashes in every
task, machine and run; unequal words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_class(separators: str) -> np.ndarray:
    """For each byte value, whether it belongs to a word; ``separators`` are ASCII characters."""
    word = np.ones(256, bool)
    word[np.frombuffer(separators.encode("ascii"), np.uint8)] = False
    return word


#: Words end at a space and at the control characters from tab to carriage return.
SPACED = byte_class(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(c for c in map(chr, range(128)) if not c.isalnum()))

_AS_IS = np.arange(256, dtype=np.uint8)
#: Maps the bytes of A-Z to those of a-z.
LOWER = _AS_IS.copy()
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit values)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Block(NamedTuple):
    """Words of consecutive texts; positions are byte offsets into ``data``."""

    first: int  # row of the block's first text
    data: np.ndarray  # bytes of the texts, joined
    bounds: np.ndarray  # where each text starts in data; one more entry than texts
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray  # index of each text's first word; one more entry than texts


def _scan(first: int, data: np.ndarray, bounds: np.ndarray, word: np.ndarray, fold: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[1:-1]
    begins[cuts] = inside[cuts]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    at = np.flatnonzero(inside)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Block(first, data, bounds, none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    heads = np.searchsorted(at, starts)
    lengths = np.diff(np.append(heads, len(at)))
    offset = np.arange(len(at)) - np.repeat(heads, lengths)
    values = _BYTE_VALUE[fold[data[at]]] * _powers(_STEP, int(lengths.max()))[offset]
    hashes = mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64))
    return Block(first, data, bounds, hashes, starts, starts + lengths, np.searchsorted(starts, bounds))


def blocks(texts: pa.Array, word: np.ndarray, lower: bool = True) -> Iterator[Block]:
    """The words of a column of texts, block by block; a null text has no words.

    ``word`` says which bytes belong to words (``SPACED``, ``ALPHANUMERIC``);
    with ``lower``, the letters A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[row : end + 1]
        yield _scan(row, data[bounds[0] : bounds[-1]], bounds - bounds[0], word, LOWER if lower else _AS_IS)
        row = end


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _WINDOW_STEP + hashes[i : i + n]
    return mix(total + np.uint64(size))

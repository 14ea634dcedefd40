"""Sliding windows over bytes or words, and their anchors (minimizers).

A window's anchor is the minimum hash of its shingles, each about half the window's length. Equal windows have equal
anchors, and adjacent windows usually share one, so a text has far fewer anchors than windows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import xxhash

from wickline.llm.arrays import sliding_uint64_view, is_run_start, hash_uint64

_HASH_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_WINDOW_BATCH_SIZE = 1 << 17


class Windows(ABC):
    """Defines how a text is split into units and how many consecutive units form a window."""

    smallest: int
    separator: bytes

    def __init__(self, size: int):
        if size < self.smallest:
            raise ValueError(f"a window needs at least {self.smallest} units")
        self.size = size

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def join(self, units: Sequence) -> bytes:
        """Join units into a text."""

    @abstractmethod
    def _stretch_hashes(self, units: Sequence) -> np.ndarray:
        """Return the hash of the shingle starting at each position."""

    def anchors(self, units: Sequence) -> np.ndarray:
        """Return the anchor of the window starting at each position."""
        num_windows = len(units) - self.size + 1
        if num_windows < 1:
            return np.empty(0, np.uint64)
        min_hashes, width = self._stretch_hashes(units), 1
        while step := min(width, len(min_hashes) - num_windows):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def anchor_runs(self, units: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and anchor of each run of windows sharing an anchor. Long texts are processed in batches."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(units), _WINDOW_BATCH_SIZE):
            batch_anchors = self.anchors(
                units[offset : offset + _WINDOW_BATCH_SIZE + self.size - 1]
            )
            run_starts = np.flatnonzero(is_run_start(batch_anchors))
            starts.append(offset + run_starts)
            anchors.append(batch_anchors[run_starts])
        return np.concatenate(starts), np.concatenate(anchors)


class ByteWindows(Windows):
    """Sliding windows over bytes."""

    smallest, separator = 8, b""

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, units: bytes) -> bytes:
        return units

    def _stretch_hashes(self, units: bytes) -> np.ndarray:
        return rolling_hashes(
            hash_uint64(sliding_uint64_view(units).copy()),
            max(1, self.size // 16),
            stride=8,
        )


class WordWindows(Windows):
    """Sliding windows over words."""

    smallest, separator = 2, b" "

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, units: Sequence[bytes]) -> bytes:
        return self.separator.join(units)

    def _stretch_hashes(self, units: Sequence[bytes]) -> np.ndarray:
        return rolling_hashes(word_hashes(units), (self.size + 1) // 2)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, count: int, stride: int = 1) -> np.ndarray:
    """Compute a polynomial hash at each position from ``count`` input hashes spaced ``stride`` apart."""
    length = len(hashes) - (count - 1) * stride
    combined = hashes[:length].copy()
    for offset in range(stride, count * stride, stride):
        combined *= _HASH_BASE
        combined += hashes[offset : offset + length]
    return combined

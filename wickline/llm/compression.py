"""Compression-based text features from two zstandard dictionaries, built from toxic and ordinary (non-toxic) text.

Each window is a single word padded with a space on either side, since longer windows dilute the signal of a single
insult. A window is flagged if its compressed size with the toxic dictionary is small, and smaller than with the
ordinary dictionary.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

# Pairs of (maximum cost with the toxic dictionary, minimum saving over the ordinary dictionary), in bytes.
THRESHOLDS = np.array(list(itertools.product((3, 4, 5, 7), (1, 2, 4))))
# Two features per threshold pair: whether at least one, and at least two, distinct windows satisfy it.
NUM_COMPRESSION_FEATURES = 2 * len(THRESHOLDS)

_MIN_MATCH = 5
_WINDOW_CACHE_SIZE = 600_000
# zstandard stores barely compressible blocks raw. Padding makes every window compressible, so all matches count.
_TAIL_PADDING = bytes(24)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def extract_normalized_words(text: bytes) -> list[bytes]:
    """Split the text on non-alphanumeric ASCII characters and lowercase A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and ordinary compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        words: Sequence[bytes],
        toxic_freq: np.ndarray,
        ordinary_freq: np.ndarray,
        max_bytes: int,
    ) -> "Dictionaries":
        """Build two dictionaries of up to ``max_bytes`` each from the per-class document frequency of each word.

        Toxic text consists mostly of ordinary words, so raw frequency is not discriminative. The toxic dictionary
        uses words that are significantly overrepresented in toxic text. The ordinary dictionary uses frequent
        ordinary words, prioritizing those that partially match the toxic dictionary.
        """
        llr = _log_likelihood_ratio(toxic_freq, ordinary_freq)
        is_toxic = (toxic_freq >= 2 * ordinary_freq) & (
            llr > math.log(2 + np.count_nonzero(toxic_freq))
        )
        toxic = _build_dictionary_content(
            (words[i] for i in np.argsort(-llr, kind="stable") if is_toxic[i]),
            max_bytes,
        )
        toxic_ngrams = set(_byte_ngrams(toxic))
        ordinary_words = [
            words[i]
            for i in np.argsort(-ordinary_freq, kind="stable")
            if ordinary_freq[i] and not is_toxic[i]
        ]
        ranked_words = sorted(
            ordinary_words,
            key=lambda word: toxic_ngrams.isdisjoint(
                _byte_ngrams(_word_to_window(word))
            ),
        )
        return cls(toxic, _build_dictionary_content(ranked_words, max_bytes))


class WindowCompressor:
    """Extracts compression features within a single task, caching the result for each distinct window."""

    def __init__(self, dictionaries: Dictionaries):
        self._toxic_cost = _make_compression_cost_fn(dictionaries.toxic)
        self._ordinary_cost = _make_compression_cost_fn(dictionaries.ordinary)
        self._seen: set[bytes] = set()
        self._grades: dict[bytes, np.ndarray] = {}

    def evidence(self, text: bytes) -> np.ndarray:
        """Return ``NUM_COMPRESSION_FEATURES`` boolean features aggregated over all windows of the text."""
        if len(self._seen) > _WINDOW_CACHE_SIZE:
            self._seen, self._grades = set(), {}
        words = set(extract_normalized_words(text))
        max_cost = THRESHOLDS.item(-1, 0)
        for word in words - self._seen:
            self._seen.add(word)
            cost = self._toxic_cost(word)
            if cost <= max_cost and (saving := self._ordinary_cost(word) - cost) > 0:
                self._grades[word] = (cost <= THRESHOLDS[:, 0]) & (
                    saving >= THRESHOLDS[:, 1]
                )
        counts = sum(
            (self._grades[word] for word in self._grades.keys() & words),
            np.zeros(len(THRESHOLDS), int),
        )
        return np.concatenate([counts >= 1, counts >= 2])


def _word_to_window(word: bytes) -> bytes:
    return b" %b " % word


def _byte_ngrams(text: bytes) -> Iterable[bytes]:
    return (
        text[start : start + _MIN_MATCH] for start in range(len(text) - _MIN_MATCH + 1)
    )


def _build_dictionary_content(words: Iterable[bytes], byte_budget: int) -> bytes:
    """Pack the leading words that fit the budget, placing the most important last, where matches are cheapest."""
    windows = []
    for word in words:
        if (byte_budget := byte_budget - len(word) - 2) < 0:
            break
        windows.append(_word_to_window(word))
    return b"".join(reversed(windows))


def _log_likelihood_ratio(
    toxic_freq: np.ndarray, ordinary_freq: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of each word's toxic rate against the base rate, or 0 if its rate is lower."""
    base_rate = (toxic_freq.sum() + 1) / (toxic_freq.sum() + ordinary_freq.sum() + 2)
    toxic_rate = np.clip(
        toxic_freq / np.maximum(toxic_freq + ordinary_freq, 1), 1e-12, 1 - 1e-12
    )
    llr = toxic_freq * np.log(toxic_rate / base_rate) + ordinary_freq * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.where(toxic_rate > base_rate, llr, 0)


def _make_compression_cost_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that measures how many bytes a word's window adds to a frame compressed with the dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        search_log=6,
        hash_log=17,
        write_content_size=False,
    )
    # Pad the dictionary because its last eight bytes are never searched.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\x01" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    baseline_size = len(compress(_TAIL_PADDING))
    template = _word_to_window(b"%b") + _TAIL_PADDING
    return lambda word: len(compress(template % word)) - baseline_size

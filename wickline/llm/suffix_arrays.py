"""NumPy suffix array and longest common prefix (LCP) array for one shard. The text is treated as zero-padded."""

import numpy as np

from wickline.llm.arrays import sliding_uint64_view, is_run_start

# Two ranks and a position fit in one 64-bit word, so each refinement step is a single integer sort.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1
_INITIAL_PREFIX_BYTES = 5


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes (at least five), breaking ties by position.

    Uses Larsson-Sadakane prefix doubling. A suffix's rank is the position of its group in the array. Each step sorts
    the non-singleton groups by the rank of the suffix following the sorted prefix, doubling that prefix's length.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(len(text), np.int32)
    rank = np.zeros(len(text) + depth, np.int32)
    indices = suffixes = np.arange(len(text), dtype=np.int32)
    keys = (
        sliding_uint64_view(text + bytes(7)).byteswap()
        >> 64 - 8 * _INITIAL_PREFIX_BYTES
    ).view(np.int64)
    prefix_len = _INITIAL_PREFIX_BYTES
    while len(indices):
        keys = keys << _BITS | suffixes
        keys.sort()
        suffix_array[indices] = suffixes = keys & MAX_BYTES
        if prefix_len >= depth:
            break
        is_group_start = is_run_start(keys >> _BITS)
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        step = min(prefix_len, depth - prefix_len)
        keys = group_ranks[unsorted].astype(np.int64) << _BITS | rank[suffixes + step]
        prefix_len = prefix_len + step
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``depth`` bytes; 0 for the first.

    Uses Kasai's algorithm in text order. When two adjacent suffixes also have adjacent predecessors, one LCP value
    is derived from the other. Bytes are compared only at the ends of these chains, eight at a time.
    """
    if not len(suffix_array):
        return suffix_array
    predecessors = np.empty(len(text), np.int32)
    predecessors[suffix_array] = np.append(len(text), suffix_array[:-1])
    padded = text + bytes(depth + 8)
    data = np.frombuffer(padded, np.uint8)
    words = sliding_uint64_view(padded)
    is_derivable = np.append(np.diff(predecessors) == 1, False) & (
        data[: len(text)] == data[predecessors]
    )
    chain_ends = np.flatnonzero(~is_derivable)
    end_lcps = np.zeros(len(chain_ends), np.int64)
    unresolved = np.arange(len(chain_ends))
    for offset in range(0, depth, 8):
        positions = chain_ends[unresolved]
        diff_bits = words[positions + offset] ^ words[predecessors[positions] + offset]
        end_lcps[unresolved] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
        unresolved = unresolved[diff_bits == 0]
    lcp = (
        np.repeat(end_lcps + chain_ends, np.diff(chain_ends, prepend=-1))
        - np.arange(len(text))
    )[suffix_array]
    lcp[0] = 0
    return np.minimum(lcp, depth)

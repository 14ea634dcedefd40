"""Blocked Bloom filters, built and probed using only DataFrame functions.

A block is one 64-bit word. A key sets one bit in each of its block's eight bytes, so a probe is a single lookup.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    when,
    xxhash64,
)

from wickline.session import get_broadcast_threshold
from wickline.sources.scratch import checkpoint

# This load gives a false positive rate of about 1 in 2,000.
_KEYS_PER_BLOCK = 2
_PAGE_BLOCKS = 16
# Size of a block in the broadcast page table, including amortised row overhead.
_BLOCK_BYTES = 12


def block_hash(key: Column) -> Column:
    """Return the hash whose low bits give the key's block index for any filter size."""
    return xxhash64(key)


def key_bit_mask(key: Column) -> Column:
    """Return a mask of the eight bits that the key sets in its block."""
    key_hash = F.hash(key)
    offsets = (
        shiftright(key_hash, 3 * byte).bitwiseAND(7) + 8 * byte for byte in range(8)
    )
    return reduce(
        operator.add,
        (call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets),
    )


def required_block_count(num_keys: int) -> int:
    """Return the block count for ``num_keys`` keys. It is a power of two so that the filter can be folded in half."""
    return max(_PAGE_BLOCKS, 1 << (num_keys // _KEYS_PER_BLOCK).bit_length())


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame with one row per page of blocks. Empty pages are omitted."""

    pages: DataFrame
    blocks: int

    @classmethod
    def build(cls, entries: DataFrame, num_blocks: int) -> "BloomFilter":
        """Build a filter by setting each entry's ``bits`` in the block at its ``address``.

        The filter is halved until it fits the broadcast threshold. This raises the false positive rate but
        introduces no false negatives.
        """
        while (
            num_blocks > _PAGE_BLOCKS
            and num_blocks * _BLOCK_BYTES
            > get_broadcast_threshold(entries.sparkSession)
        ):
            num_blocks //= 2
        page, offset = _locate_block(col("address"), num_blocks)
        words = (
            bit_or(when(offset == i, col("bits")).otherwise(0))
            for i in range(_PAGE_BLOCKS)
        )
        pages = entries.groupBy(page.alias("filter_page")).agg(
            array(*words).alias("filter_words")
        )
        return cls(checkpoint(pages), num_blocks)

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``possible_hit`` column that is true where ``key_col`` may be in the filter. Requires no shuffle."""
        page, offset = _locate_block(block_hash(col(key_col)), self.blocks)
        missing_bits = key_bit_mask(col(key_col)).bitwiseAND(
            bitwise_not(col("filter_words")[offset])
        )
        joined = df.join(broadcast(self.pages), page == col("filter_page"), "left")
        return joined.select(
            *df.columns, coalesce(missing_bits == 0, lit(False)).alias("possible_hit")
        )


def _locate_block(address: Column, num_blocks: int) -> tuple[Column, Column]:
    block_index = address.bitwiseAND(num_blocks - 1)
    return call_function("div", block_index, lit(_PAGE_BLOCKS)), (
        block_index % _PAGE_BLOCKS
    ).cast("int")

"""A Bloom filter over the address history that stores no addresses and has no false negatives.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table. Each address
hashes to one block, a row of eight 64-bit words, and sets one bit in each word. The filter is built
with an aggregation and probed with a join, so it has no size limit and needs no broadcast. It uses
two bytes per address and has a false positive rate of about 0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from mailtally.schemas import LONG, Table, schema_of
from mailtally.sources.store import Snapshot, SnapshotStore

ADDRESSES_PER_BLOCK = 32

_WORDS = [f"word_{index}" for index in range(8)]
KNOWN_ADDRESSES = Table(
    "known_addresses", schema_of(block=LONG, **dict.fromkeys(_WORDS, LONG))
)


def publish_bloom_filter(history: DataFrame, store: SnapshotStore) -> Snapshot:
    """Publish a Bloom filter on ``email``, recording its block count in the snapshot metadata."""
    num_blocks = history.count() // ADDRESSES_PER_BLOCK + 1
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bits().items()]
    bloom_filter = _with_hashes(history, num_blocks).groupBy("block").agg(*word_aggs)
    return store.publish(
        {KNOWN_ADDRESSES: bloom_filter}, known_address_blocks=num_blocks
    )


def probe_bloom_filter(addresses: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known`` to rows with distinct ``email`` values. False means definitely new."""
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in _bits().items()]
    )
    return (
        _with_hashes(addresses, snapshot.notes["known_address_blocks"])
        .join(snapshot.read(KNOWN_ADDRESSES), "block", "left")
        .select(
            *addresses.columns, coalesce(all_bits_set, lit(False)).alias("maybe_known")
        )
    )


def _with_hashes(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64("email"), lit(num_blocks)),
            "bit_source": xxhash64(lit("bits"), "email"),
        }
    )


def _bits() -> dict[str, Column]:
    """Return a single-bit mask per word, with the bit position taken from six bits of the hash."""
    one = lit(1).cast("long")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright("bit_source", 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORDS)
    }

"""MinHash LSH for finding near-duplicate lines whose SimHashes are too far apart.

An anchor is a MinHash value: the minimum of a line's features under one random permutation. Two
lines share an anchor with probability equal to the Jaccard similarity of their features, and become
a candidate pair if all three anchors of a band match. With 10% of the words replaced, the Jaccard
similarity of word bigrams is at least about two thirds.
"""

import random
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, least, lit, shiftleft, shiftright, size

NUM_ANCHORS = 24

# Each band uses the anchors at these offsets from its index. Any two bands share at most one.
_BAND_OFFSETS = (0, 1, 3)
# Odd multipliers permute the 32-bit hashes; these are small enough for products to fit in 64 bits.
_HASH_MULTIPLIERS = [
    int(random.Random(seed).random() * 2**31) | 1 for seed in range(NUM_ANCHORS)
]
# Array columns have per-element storage overhead, so several anchors are packed into each long.
_ANCHOR_BITS, _ANCHORS_PER_LONG = 15, 4


def word_pair_anchors(words: Column, positions: list[Column]) -> Column:
    """Aggregate a line's word bigrams into anchors. Positions wrap around after the last word."""

    def get_word(pos: Column) -> Column:
        return get(words, pos % size(words))

    return _compute_anchors(
        [F.hash(get_word(pos), get_word(pos + 1)) for pos in positions]
    )


def trigram_anchors(trigram: Column) -> Column:
    """Aggregate character trigrams into anchors, for lines with too few words."""
    return _compute_anchors([F.hash(trigram)])


def band_bucket(anchors: Column, band_index: int) -> Column:
    """Return a line's LSH bucket for one of the ``NUM_ANCHORS`` bands."""
    positions = [
        divmod((band_index + offset) % NUM_ANCHORS, _ANCHORS_PER_LONG)
        for offset in _BAND_OFFSETS
    ]
    band_anchors = [
        shiftright(anchors[index], slot * _ANCHOR_BITS) for index, slot in positions
    ]
    return _pack_bits([*band_anchors, lit(band_index).cast("long")])


def _compute_anchors(features: list[Column]) -> Column:
    def compute_minhash(multiplier: int) -> Column:
        permuted = [
            (feature.cast("long") * multiplier).bitwiseAND(2**32 - 1)
            for feature in features
        ]
        return F.min(least(*permuted) if len(permuted) > 1 else permuted[0])

    minhashes = [compute_minhash(m) for m in _HASH_MULTIPLIERS]
    starts = range(0, NUM_ANCHORS, _ANCHORS_PER_LONG)
    return array(
        *(_pack_bits(minhashes[start : start + _ANCHORS_PER_LONG]) for start in starts)
    )


def _pack_bits(values: list[Column]) -> Column:
    """Pack the low ``_ANCHOR_BITS`` bits of each value into one long, least significant first."""
    shifted = (
        shiftleft(value.bitwiseAND(2**_ANCHOR_BITS - 1), slot * _ANCHOR_BITS)
        for slot, value in enumerate(values)
    )
    return reduce(Column.bitwiseOR, shifted)

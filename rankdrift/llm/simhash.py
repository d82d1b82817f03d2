"""SimHash fingerprints and block masks for near-duplicate search, using only Spark built-ins.

Each word contributes a pseudo-random weight to each bit, and the sign of the sum sets the bit. The
weights are heavy-tailed, as in sign stable projections (Li, 2015). With weights of plus or minus
one, the fraction of flipped bits would scale with the square root of the fraction of changed words.
Here it is roughly proportional, so a small Hamming distance finds far more near duplicates.
"""

import json
import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

SIMHASH_BITS = 64

# A word's hash selects its weight for each bit from a lookup table. Weights are at most 2**18 and
# arrays hold fewer than 2**31 words, so each per-bit sum is exact in double precision.
_BALLOT_BITS, _TAIL_POWER = 9, 2
# Down-weight short words: most are stop words, which would make unrelated lines look similar.
_SHORT_WORD_BYTES, _SHORT_WORD_SHARE = 3, 1 / 16
# Updating an aggregate costs far more than a weight lookup, so batch several words per row.
_WORDS_PER_ROW = 4

# Shuffling and sorting a row costs about as much as comparing this many SimHashes.
_COMPARISONS_PER_ROW = 200


def with_simhash(lines: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and compute the ``simhash`` of ``words``, which must not be empty.

    ``extra_aggs`` are additional aggregations over the ``words`` at :func:`word_positions`.
    """
    lookups_per_hash = SIMHASH_BITS // _BALLOT_BITS
    n_weights = 2**_BALLOT_BITS
    slots = range(_WORDS_PER_ROW)
    words = {f"word{slot}": expr(f"get(words, place + {slot})") for slot in slots}
    hashes = {
        f"hash{slot}_{seed}": expr(f"xxhash64({seed}, word{slot})")
        for slot in slots
        for seed in range(math.ceil(SIMHASH_BITS / lookups_per_hash))
    }
    offsets = {
        f"offset{slot}": when(isnull(f"word{slot}"), 2 * n_weights)
        .when(octet_length(f"word{slot}") > _SHORT_WORD_BYTES, 0)
        .otherwise(n_weights)
        for slot in slots
    }

    def sum_weights(bit: int) -> Column:
        index_suffix = f"{bit // lookups_per_hash} >> {bit % lookups_per_hash * _BALLOT_BITS} & {n_weights - 1}"
        terms = (
            f"ballots[int(hash{slot}_{index_suffix}) | offset{slot}]" for slot in slots
        )
        return F.sum(expr(" + ".join(terms)))

    simhash = aggregate(
        array(*map(sum_weights, reversed(range(SIMHASH_BITS)))),
        lit(0).cast("long"),
        lambda acc, total: shiftleft(acc, 1).bitwiseOR((total >= 0).cast("long")),
    )
    starts = sequence(lit(0), size("words") - 1, lit(_WORDS_PER_ROW))
    return (
        lines.withColumn("place", explode_outer(starts))
        .withColumns(words)
        .withColumns(
            hashes | offsets | {"ballots": _weight_lookup_table(lines.sparkSession)}
        )
        .groupBy(*keys)
        .agg(
            simhash.alias("simhash"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )


def word_positions() -> list[Column]:
    """Return the word indices of one exploded :func:`with_simhash` row; some may be out of bounds."""
    return [col("place") + slot for slot in range(_WORDS_PER_ROW)]


def block_masks(max_distance: int, n_lines: int) -> list[int]:
    """Return bit masks such that SimHashes within ``max_distance`` match under at least one.

    Bits are assigned to blocks round-robin. At most ``max_distance`` blocks can differ, so each
    mask excludes one combination of that many blocks. More blocks mean more masks, but wider ones
    with fewer random collisions among ``n_lines`` lines. The block count with the lowest estimated
    cost is used; every block count finds the same pairs.
    """

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_lines / 2 ** (
            SIMHASH_BITS * (1 - max_distance / n_blocks)
        )
        return math.comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_ROW + expected_collisions
        )

    n_blocks = min(range(max_distance + 1, SIMHASH_BITS + 1), key=estimate_cost)
    masks = [
        sum(
            1 << bit
            for bit in range(SIMHASH_BITS)
            if bit % n_blocks not in excluded_blocks
        )
        for excluded_blocks in combinations(range(n_blocks), max_distance)
    ]
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _weight_lookup_table(spark: SparkSession) -> Column:
    """Build the weights for long, short and null words, non-nullable so lookups skip null checks."""
    weights_json = lit(
        json.dumps(
            _power_law_quantiles(1)
            + _power_law_quantiles(_SHORT_WORD_SHARE)
            + _power_law_quantiles(0)
        )
    )
    table = transform(
        from_json(weights_json, "array<double>"), lambda v: coalesce(v, lit(0.0))
    )
    # A scalar subquery avoids copying the table into rows or inlining it in the plan for each sum.
    return coalesce(spark.range(1).select(table).scalar(), array(lit(0.0)))


def _power_law_quantiles(scale: float) -> list[int]:
    """Return the quantiles of a symmetric power-law distribution."""
    count = 2 ** (_BALLOT_BITS - 1)
    weights = [
        math.ceil(scale * (count / (rank + 0.5)) ** _TAIL_POWER)
        for rank in range(count)
    ]
    return [*weights, *(-weight for weight in weights)]

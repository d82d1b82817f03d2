"""Block-partitioned (tiled) joins for matrix-shaped results.

Some reports are inherently a matrix, such as series by series or coin by time. Both axes are
hash-partitioned into blocks and equi-joined on the block pair. The block size bounds the work per
tile, so adding keys increases the number of tiles rather than their size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, explode, lit, pmod, sequence

BLOCK_KEYS = 500
TILE_COLUMNS = ["row_block", "column_block"]


def block_count(num_keys: int, block_keys: int = BLOCK_KEYS) -> int:
    """Return the number of blocks needed for an axis with ``num_keys`` keys."""
    return max(1, math.ceil(num_keys / block_keys))


def hash_to_block(key: str, num_blocks: int | Column) -> Column:
    """Hash a key column to a block index."""
    return pmod(F.hash(key), num_blocks)


def explode_blocks(num_blocks: int | Column) -> Column:
    """Return a generator column that replicates a row to every block of the other axis."""
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def join_tiles(
    row_df: DataFrame,
    column_df: DataFrame,
    keys: tuple[str, str],
    blocks: tuple[int, int],
    on: Sequence[str] = (),
) -> DataFrame:
    """Build matrix cells from all ``row_df`` and ``column_df`` pairs with equal ``on`` columns.

    ``keys`` gives the key column of each axis, and ``blocks`` gives its block count.
    """
    left_df = row_df.withColumns(
        {
            "row_block": hash_to_block(keys[0], blocks[0]),
            "column_block": explode_blocks(blocks[1]),
        }
    )
    right_df = column_df.withColumns(
        {
            "row_block": explode_blocks(blocks[0]),
            "column_block": hash_to_block(keys[1], blocks[1]),
        }
    )
    return left_df.join(right_df, [*TILE_COLUMNS, *on]).drop(*TILE_COLUMNS)


def complete_grid(
    df: DataFrame, index: str, key: str, block_keys: int = BLOCK_KEYS
) -> DataFrame:
    """Add a null-filled row for every missing combination of ``index`` and ``key`` values.

    ``df`` is scanned several times, so it should be persisted or checkpointed.
    """
    counts = df.agg(approx_count_distinct(index), approx_count_distinct(key)).first()
    blocks = (block_count(counts[0], block_keys), block_count(counts[1], block_keys))
    axes = df.select(index).distinct(), df.select(key).distinct()
    return join_tiles(*axes, (index, key), blocks).join(df, [index, key], "left")

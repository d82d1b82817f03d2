"""Similarity search for correlated series, without materializing all pairs.

The input has a string ``key`` and a ``profile``: a mean-centred, L2-normalized series, so the
dot product of two profiles is their Pearson correlation. Tasks multiply one bounded tile of
profiles at a time and emit only the rows needed for the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    xxhash64,
)

from rankdrift.operators.components import label_components
from rankdrift.operators.ranking import top_n_per_group
from rankdrift.operators.tiles import (
    TILE_COLUMNS,
    block_count,
    hash_to_block,
    explode_blocks,
)
from rankdrift.runtime import checkpoint

BLOCK_PROFILES = 2_000
CELL_PROFILES = 1_000
PROBED_CELLS = 16
MAX_CELLS = 50_000
_SCORES_PER_STEP = 4_000_000


def find_similarity_edges(
    profiles: DataFrame, threshold: float, block_profiles: int = BLOCK_PROFILES
) -> DataFrame:
    """Return a reduced edge list (``a``, ``b``) for the similarity graph.

    The edges yield the same connected components as all pairs with a correlation at or above
    ``threshold``. The search is exact. Each tile emits at most one edge per key, no matter how
    many of its pairs qualify. ``profiles`` is read several times, so it should be checkpointed.
    """

    def find_tile_edges(
        row_pdf: pd.DataFrame, column_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if row_pdf.empty or column_pdf.empty:
            return pd.DataFrame()
        src, dst = np.nonzero(
            _to_profile_matrix(row_pdf) @ _to_profile_matrix(column_pdf).T >= threshold
        )
        keys = np.concatenate([row_pdf["key"], column_pdf["key"]])
        roots = keys[label_components(len(keys), src, dst + len(row_pdf))]
        return pd.DataFrame({"a": keys, "b": roots})[keys != roots]

    num_blocks = block_count(profiles.count(), block_profiles)
    key_block = hash_to_block("key", num_blocks)
    all_blocks = explode_blocks(num_blocks)
    in_lower_triangle = col("row_block") >= col("column_block")
    row_df = _assign_tile(profiles, row_block=key_block, column_block=all_blocks).where(
        in_lower_triangle
    )
    column_df = _assign_tile(
        profiles, row_block=all_blocks, column_block=key_block
    ).where(in_lower_triangle)
    tiles = row_df.groupBy(TILE_COLUMNS).cogroup(column_df.groupBy(TILE_COLUMNS))
    return tiles.applyInPandas(find_tile_edges, "a STRING, b STRING")


def nearest_neighbours(
    profiles: DataFrame,
    k: int,
    cell_profiles: int = CELL_PROFILES,
    probed_cells: int = PROBED_CELLS,
    block_profiles: int = BLOCK_PROFILES,
) -> DataFrame:
    """Return each key's top ``k`` matches: ``neighbour``, exact ``correlation`` and ``position``.

    Uses an inverted file (IVF) index: profiles are assigned to cells around sampled pivots, and
    each query probes only its nearest cells. The search is exact with at most ``probed_cells``
    cells. Beyond that it is approximate: the cost is roughly O(n^1.5) in the number of keys, and
    neighbours in unprobed cells are missed.
    """
    profiles = checkpoint(profiles.select("key", "profile"))
    num_keys = profiles.count()
    num_cells = min(
        block_count(num_keys, max(cell_profiles, math.isqrt(num_keys))), MAX_CELLS
    )
    assigned_df = checkpoint(
        _with_nearest_cells(profiles, num_cells, max(probed_cells, k + 1))
    )

    query_df = assigned_df.withColumn("cell", explode("cells"))
    # Identical profiles tie for every query, so only k + 1 of them need to be indexed.
    nearest_cell_df = assigned_df.withColumn("cell", get("cells", 0))
    index_df = top_n_per_group(nearest_cell_df, ["cell", "profile"], ["key"], k + 1)

    def count_blocks_per_cell(df: DataFrame, output_col: str) -> DataFrame:
        num_blocks = ceil(count("*") / block_profiles).cast("int")
        return df.groupBy("cell").agg(num_blocks.alias(output_col))

    # Split large cells into tiles. The layout has at most MAX_CELLS rows, so it can be broadcast.
    tile_layout = count_blocks_per_cell(query_df, "rows").join(
        count_blocks_per_cell(index_df, "columns"), "cell"
    )
    row_df = _assign_tile(
        query_df.join(broadcast(tile_layout), "cell"),
        cell=col("cell"),
        row_block=hash_to_block("key", col("rows")),
        column_block=explode_blocks(col("columns")),
    )
    column_df = _assign_tile(
        index_df.join(broadcast(tile_layout), "cell"),
        cell=col("cell"),
        row_block=explode_blocks(col("rows")),
        column_block=hash_to_block("key", col("columns")),
    )

    def find_tile_neighbours(
        query_pdf: pd.DataFrame, index_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or index_pdf.empty:
            return pd.DataFrame()
        scores = _to_profile_matrix(query_pdf) @ _to_profile_matrix(index_pdf).T
        top_indices = _top_k_indices(scores, k + 1)
        neighbours = {
            "key": query_pdf["key"].to_numpy().repeat(top_indices.shape[1]),
            "neighbour": index_pdf["key"].to_numpy()[top_indices].ravel(),
            "correlation": np.take_along_axis(scores, top_indices, axis=1)
            .clip(-1, 1)
            .ravel(),
        }
        return pd.DataFrame(neighbours)

    candidates = (
        row_df.groupBy("cell", *TILE_COLUMNS)
        .cogroup(column_df.groupBy("cell", *TILE_COLUMNS))
        .applyInPandas(
            find_tile_neighbours, "key STRING, neighbour STRING, correlation DOUBLE"
        )
        .where(col("key") != col("neighbour"))
    )
    return top_n_per_group(candidates, ["key"], [desc("correlation"), "neighbour"], k)


def _with_nearest_cells(
    profiles: DataFrame, num_cells: int, num_probes: int
) -> DataFrame:
    """Add ``cells``, the indices of the ``num_probes`` nearest pivots, nearest first."""
    distinct_profiles = profiles.groupBy("profile").agg(F.min("key").alias("key"))
    pivot_rows = distinct_profiles.orderBy(xxhash64("key"), "key").take(num_cells)
    broadcast_pivots = profiles.sparkSession.sparkContext.broadcast(
        (
            pd.Index([row.key for row in pivot_rows]),
            np.array([row.profile for row in pivot_rows]),
        )
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot_keys, pivot_profiles = broadcast_pivots.value
        chunk_size = _SCORES_PER_STEP // num_cells
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.iloc[start : start + chunk_size]
                scores = _to_profile_matrix(chunk) @ pivot_profiles.T
                # Force each pivot into its own cell so rounding error can't leave a cell empty.
                pivot_indices = pivot_keys.get_indexer(chunk["key"])
                scores[pivot_indices >= 0, pivot_indices[pivot_indices >= 0]] = np.inf
                yield chunk.assign(
                    cells=list(_top_k_indices(scores, num_probes).astype(np.int32))
                )

    return profiles.mapInPandas(
        assign_cells, "key STRING, profile ARRAY<DOUBLE>, cells ARRAY<INT>"
    )


def _assign_tile(profiles: DataFrame, **tile_columns) -> DataFrame:
    # Re-alias every column to avoid ambiguous references when both cogroup sides share a source.
    columns = {"key": col("key"), "profile": col("profile"), **tile_columns}
    return profiles.select(*(column.alias(name) for name, column in columns.items()))


def _to_profile_matrix(profiles: pd.DataFrame) -> np.ndarray:
    return np.stack(profiles["profile"].to_numpy())


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` highest scores in each row, highest first."""
    k = min(k, scores.shape[1])
    top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)

"""Cluster near-duplicate embeddings using multi-probe E8 lattice LSH and exact cosine similarity.

Identical vectors collapse into one node. In each hash table, a node is indexed in one cell (as a
"resident") and probes that cell and a few neighbors (as a "visitor"). Two nodes collide if the
later one in hash order probes the earlier one's cell. Each cell is compared in bounded-size tiles.
An edge is counted only in the first table where its nodes collide, so tasks can emit partial
degrees and spanning trees instead of every pair in a large cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    first,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rankdrift.llm.frames import store
from rankdrift.llm.lattice import LatticeHash
from rankdrift.operators.components import component_labels, label_components

# Approximate maximum number of rows on each side (indexed and probe) of a tile.
TILE_ROWS = 512

_EDGE_BATCH_SIZE = 2**19
_NODE_STATS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    lattice: LatticeHash = LatticeHash(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows are
    linked if they have the same label and dimension, collide in a hash table, and have a
    double-precision cosine similarity of at least ``min_cosine``. With the defaults, recall is
    99.9% at the threshold and higher for closer pairs. A row is never linked if its label is null
    or its vector is null, empty, all zeros, or contains a null or non-finite element.

    ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id. A row with a null id is kept only if its component has no non-null id.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    blocking_key = xxhash64("label", size(vector))
    hashes = xxhash64(vector).alias("hash"), xxhash64(blocking_key, vector).alias(
        "second_hash"
    )
    content_key = struct(blocking_key.alias("space"), *hashes)
    keyed_vectors = vectors.select(
        "vec_id", when(is_valid, content_key).alias("content"), "embedding"
    )
    nodes = store(
        keyed_vectors.filter(isnotnull("content"))
        .groupBy("content")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    search = _Search(lattice, min_cosine)
    partial_stats = store(
        _assign_tiles(nodes, search, tile_rows)
        .join(nodes.select("node", "embedding", "copies", "content.hash"), "node")
        .repartition("tile")
        .sortWithinPartitions(size("embedding"), "table", "tile")
        .mapInArrow(search.tally, "node BIGINT, root BIGINT, links BIGINT")
    )
    labels = component_labels(partial_stats.select("node", "root").toDF("a", "b"))
    min_ids = (
        nodes.join(labels, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("lowest"))
    )
    node_stats = store(
        nodes.join(
            partial_stats.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(labels.join(store(min_ids), "component"), "node", "left")
        .select(
            "content",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
            coalesce("lowest", "first_id").alias("lowest"),
        )
    )
    component_id = coalesce("lowest", "vec_id")
    return keyed_vectors.join(node_stats, "content", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_tiles(nodes: DataFrame, search: "_Search", tile_rows: int) -> DataFrame:
    """Return ``table``, ``tile``, ``node`` and ``resident`` for candidate nodes, without vectors."""
    cells_per_table = search.lattice.probes + 1
    cells = arrow_udf(search.all_cells, "ARRAY<BIGINT>")("embedding")
    hashed = store(nodes.select("node", "content.space", cells.alias("cells")))
    probes = hashed.select("node", "space", posexplode("cells")).select(
        "node",
        xxhash64("space", "col").alias("cell"),
        expr(f"int(pos div {cells_per_table})").alias("table"),
        (col("pos") % cells_per_table == 0).alias("at_home"),
    )
    cell_counts = store(
        probes.groupBy("table", "cell")
        .agg(count_if("at_home").alias("residents"), count("*").alias("visitors"))
        .filter((col("residents") > 0) & (col("visitors") > 1))
    )
    grid_rows, grid_cols = (
        ceil(col(name) / tile_rows) for name in ("residents", "visitors")
    )
    row, column = (
        pmod(xxhash64("node"), num_splits) for num_splits in (grid_rows, grid_cols)
    )

    def make_assignment(row: Column, column: Column, is_indexed: bool) -> Column:
        tile = xxhash64("cell", row, column)
        return struct(tile.alias("tile"), lit(is_indexed).alias("resident"))

    probe_tiles = transform(
        sequence(lit(0), grid_rows - 1), lambda n: make_assignment(n, column, False)
    )
    indexed_tiles = transform(
        sequence(lit(0), grid_cols - 1), lambda n: make_assignment(row, n, True)
    )
    assignments = when(col("at_home"), concat(probe_tiles, indexed_tiles)).otherwise(
        probe_tiles
    )
    return probes.join(cell_counts, ["table", "cell"]).select(
        "table", "node", inline(assignments)
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side hashing and similarity search."""

    lattice: LatticeHash
    min_cosine: float

    def all_cells(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's lattice cells, concatenated in hash table order."""
        dims = embeddings.value_lengths().to_numpy()
        tables = range(self.lattice.tables)
        cells = np.empty((len(dims), len(tables) * (self.lattice.probes + 1)), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _normalize_embeddings(embeddings.filter(dims == dim))
            table_cells = [
                self.lattice.cells(unit_vectors, table, self.min_cosine)
                for table in tables
            ]
            cells[dims == dim] = np.hstack(table_cells)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partial ``links`` count and a local component ``root`` for each linked node."""
        for batch in _rebatch_by_tile(batches):
            table = batch["table"][0].as_py()
            ids = batch["node"].to_numpy()
            unit_vectors = _normalize_embeddings(batch["embedding"])
            copies = batch["copies"].to_numpy()
            for edges in self._links(batch):
                nodes, first_indices, local_ids = np.unique(
                    ids[edges], return_index=True, return_inverse=True
                )
                node_rows = edges.ravel()[first_indices]
                a, b = self._first_meetings(
                    unit_vectors[node_rows], *local_ids.reshape(2, -1), table
                )
                degrees = np.bincount(
                    np.append(a, b), copies[node_rows[np.append(b, a)]], len(nodes)
                )
                roots = nodes[label_components(len(nodes), a, b)]
                columns = [
                    values[degrees > 0]
                    for values in (nodes, roots, degrees.astype(np.int64))
                ]
                yield pa.record_batch(columns, _NODE_STATS_SCHEMA)

    def _links(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield row indices of similar (indexed node, later probe) pairs in bounded-size chunks."""
        vectors = _scale_embeddings(batch["embedding"])
        hashes = batch["hash"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        ids = batch["node"].to_numpy()
        is_indexed = batch["resident"].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        pairs, num_pairs = [], 0
        for tile in np.split(np.arange(len(batch)), boundaries):
            indexed = tile[is_indexed[tile]]
            probes = tile[~is_indexed[tile]]
            cosines = (
                vectors[indexed]
                @ vectors[probes].T
                / (norms[indexed, None] * norms[probes])
            )
            indexed_hits, probe_hits = np.nonzero(cosines >= self.min_cosine)
            pairs.append((indexed[indexed_hits], probes[probe_hits]))
            num_pairs += len(indexed_hits)
            if num_pairs >= _EDGE_BATCH_SIZE or tile[-1] == len(batch) - 1:
                a, b = map(np.concatenate, zip(*pairs))
                is_ordered = np.where(
                    hashes[a] == hashes[b], ids[a] < ids[b], hashes[a] < hashes[b]
                )
                yield np.stack([a[is_ordered], b[is_ordered]])
                pairs, num_pairs = [], 0

    def _first_meetings(
        self, unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs (indexed ``a``, probe ``b``) that did not collide in an earlier table."""
        cells = np.empty((len(unit_vectors), self.lattice.probes + 1), np.int64)
        for earlier_table in range(table):
            if not len(a):
                break
            remaining = np.flatnonzero(np.bincount(np.append(a, b)))
            cells[remaining] = self.lattice.cells(
                unit_vectors[remaining], earlier_table, self.min_cosine
            )
            no_collision = (cells[b] != cells[a, :1]).all(axis=1)
            a, b = a[no_collision], b[no_collision]
        return a, b


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of complete tiles, each with one table and dimension."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = (
            combined["embedding"].value_lengths(),
            combined["table"],
            combined["tile"],
        )
        new_dim, new_table, new_tile = (np.diff(key.to_numpy()) != 0 for key in keys)
        boundaries = np.union1d(
            np.flatnonzero(new_dim | new_table), np.flatnonzero(new_tile)[-1:]
        )
        start = 0
        for end in boundaries + 1:
            yield combined.slice(start, end - start)
            start = end
        pending = [combined.slice(start)]
    yield from pending


def _scale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    scaled = _scale_embeddings(embeddings)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

"""Locality-sensitive hashing of unit vectors using the E8 lattice (Jegou et al., 2008).

E8 is the densest sphere packing in eight dimensions, so its cells are rounder than cubes and
separate nearby points less often. Its points have all-integer or all-half-integer coordinates,
with an even sum.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from rankdrift.llm.words import mix64

_BATCH_ROWS = 2_048


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def e8_neighbours() -> np.ndarray:
    """Return the offsets to a lattice point's 240 nearest neighbours, one per Voronoi facet."""
    axes = np.eye(8)
    integer = [
        a * u + b * v
        for u, v in combinations(axes, 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer = [
        coords for coords in product((0.5, -0.5), repeat=8) if sum(coords) % 2 == 0
    ]
    return np.array(integer + half_integer)


_NEIGHBOUR_OFFSETS = e8_neighbours()


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` random projections, each onto ``blocks`` copies of E8.

    A vector maps to its own cell and the ``probes`` neighbouring cells with the nearest boundaries.
    Projections are scaled so that two vectors at the cosine threshold differ by ``noise`` lattice
    units per coordinate. More blocks reduce random collisions but require more tables.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 6
    noise: float = 0.085
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, table_id: int, min_cosine: float
    ) -> np.ndarray:
        """Return each unit vector's cell hash, followed by the hashes of the cells it probes."""
        rng = np.random.default_rng([self.seed, table_id, unit_vectors.shape[1]])
        scale = self.noise / np.sqrt(max(2 - 2 * min_cosine, 1e-9))
        projection = scale * _random_orthogonal_projection(
            rng, unit_vectors.shape[1], 8 * self.blocks
        )
        shift = rng.uniform(0, 2, 8 * self.blocks)
        # A cell's hash is linear in its coordinates, so each neighbour offset adds a constant.
        coeffs = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        offset_hashes = (coeffs @ (2 * _NEIGHBOUR_OFFSETS).astype(np.int64).T).ravel()
        hashes = np.empty((len(unit_vectors), 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            points = (unit_vectors[batch] @ projection + shift).reshape(-1, 8)
            centres = nearest_e8(points)
            cell_hash = (2 * centres).astype(np.int64).reshape(
                -1, coeffs.size
            ) @ coeffs.ravel()
            probe_scores = ((centres - points) @ _NEIGHBOUR_OFFSETS.T).reshape(
                len(cell_hash), -1
            )
            nearest = np.argpartition(probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            hashes[batch] = np.column_stack(
                [cell_hash, cell_hash[:, None] + offset_hashes[nearest]]
            )
        return mix64((hashes + rng.integers(2**63)).view(np.uint64)).view(np.int64)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dim = np.abs(points - rounded)[odd].argmax(axis=1)
    rounded[odd, worst_dim] += np.where(
        points[odd, worst_dim] >= rounded[odd, worst_dim], 1, -1
    )
    return rounded


def _random_orthogonal_projection(
    rng: np.random.Generator, input_dim: int, output_dim: int
) -> np.ndarray:
    """Return a random orthogonal projection that gives a unit vector variance 1 per coordinate."""
    u, _, vt = np.linalg.svd(
        rng.normal(size=(input_dim, output_dim)), full_matrices=False
    )
    return u @ vt * np.sqrt(max(input_dim, output_dim))

"""Locality-sensitive hashing on the E8 lattice, the best known lattice quantizer in eight dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

# The lattice's 240 shortest vectors: the offsets from a Voronoi cell to the neighbours that share a face with it.
ROOTS = np.array(
    [
        point
        for values in ((-1, 0, 1), (-0.5, 0.5))
        for point in product(values, repeat=8)
        if sum(coord * coord for coord in point) == 2 and sum(point) % 2 == 0
    ]
)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Decode the last axis (length 8) to the nearest E8 point: all integers or all half-integers, with an even sum."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(integer_is_nearer[..., None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.round(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + (
        is_max_error & (rounded.sum(axis=-1, keepdims=True) % 2 == 1)
    ) * np.where(errors < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH on the E8 lattice.

    Each of the `tables` hash tables randomly projects a vector to `blocks` 8-dimensional points and decodes them to
    one cell. The vector also probes the `probes` neighbouring cells with the nearest faces. Projections are scaled so
    that the per-coordinate difference between two vectors at the search radius has standard deviation `spread`. More
    blocks reduce false positives; more tables or probes improve recall.
    """

    tables: int = 8
    blocks: int = 4
    probes: int = 3
    spread: float = 0.08
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return 64-bit cell keys indexed by (vector, table, probe). Probe 0 is the cell containing the vector."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        multipliers = rng.integers(-(1 << 63), 1 << 63, shape) | 1
        salts = rng.integers(-(1 << 63), 1 << 63, self.tables)
        shifts = rng.uniform(0, 2, shape)
        projection = rng.normal(
            0, self.spread / radius, (unit_vectors.shape[1], *shape)
        )

        points = np.tensordot(unit_vectors, projection, axes=1) + shifts
        decoded = nearest_point(points)
        # The key is linear in the coordinates, so a neighbour's key is the cell's key plus the root's key.
        base_keys = ((2 * decoded).astype(np.int64) * multipliers).sum(
            axis=(2, 3)
        ) + salts
        root_keys = (multipliers @ (2 * ROOTS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        face_scores = ((points - decoded).reshape(-1, 8) @ ROOTS.T).reshape(
            *base_keys.shape, -1
        )
        cell_keys = [base_keys]
        for _ in range(self.probes):
            nearest_face = face_scores.argmax(axis=2)
            cell_keys.append(
                base_keys + root_keys[np.arange(self.tables), nearest_face]
            )
            np.put_along_axis(face_scores, nearest_face[..., None], -np.inf, axis=2)
        return np.stack(cell_keys, axis=2)

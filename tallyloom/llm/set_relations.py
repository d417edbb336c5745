"""Exact set similarity join within one tile, using set relations (Wang, Qin, Lin, Zhang and Chang, 2017).

Sets consist of weighted atoms in a single global order. An entry's reach is the maximum size of a set that could still
match the entry's set if they shared no earlier atom. Reach decreases with the entry's position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.batches import run_start_mask, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SetCollection:
    """Sets in CSR layout: set i has `sizes[i]` elements and the entries in `offsets[i]:offsets[i + 1]`.

    Atom ids are zero-based indices into `weights`. Elements unique to one set do not belong to any atom.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    atoms: np.ndarray
    reaches: np.ndarray
    weights: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The set id of each entry."""
        return np.repeat(np.arange(len(self.sizes)), np.diff(self.offsets))


class BlockIndex:
    """An inverted index on atoms, with each posting list split into blocks by set size and sorted by position."""

    def __init__(self, sets: SetCollection, entry_mask: np.ndarray) -> None:
        set_ids = sets.owners[entry_mask]
        reaches = sets.reaches[entry_mask]
        keys = sets.atoms[entry_mask] << 32 | sets.sizes[set_ids]
        order = np.lexsort((-reaches, keys))
        is_start = run_start_mask(keys[order])
        self._owners = set_ids[order]
        self._block_keys = keys[order][is_start]
        self._block_starts = np.flatnonzero(is_start)
        self._entry_keys = (np.cumsum(is_start) << 32) - reaches[order]

    def probe(
        self, atoms: np.ndarray, reaches: np.ndarray, size: int, smallest: int
    ) -> np.ndarray:
        """Return the candidate set ids for a probe set with the given prefix entries.

        Blocks whose set size is below `smallest` or above the probe entry's reach are skipped. Every other block is
        scanned until the first entry whose reach is below `size`.
        """
        first_blocks = np.searchsorted(self._block_keys, atoms << 32 | smallest)
        blocks = concat_ranges(
            first_blocks,
            np.searchsorted(self._block_keys, atoms << 32 | reaches, side="right")
            - first_blocks,
        )
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, ((blocks + 1) << 32) - size, side="right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )


class OverlapCounter:
    """Computes the exact overlap of successive probe sets with all indexed sets."""

    def __init__(self, sets: SetCollection, entry_mask: np.ndarray) -> None:
        atoms = sets.atoms[entry_mask]
        self._holders = sets.owners[entry_mask][np.argsort(atoms)]
        self._weights = sets.weights
        self._lengths = np.bincount(atoms, minlength=len(sets.weights))
        self._starts = lengths_to_offsets(self._lengths)
        self._last = atoms[:0]
        self._answer = np.zeros(len(sets.sizes), np.int64)

    def of(self, atoms: np.ndarray) -> np.ndarray:
        """Return the overlaps for `atoms`, updating the last result incrementally if that reads fewer posting lists."""
        added = np.setdiff1d(atoms, self._last, assume_unique=True)
        removed = np.setdiff1d(self._last, atoms, assume_unique=True)
        if len(added) + len(removed) < len(atoms):
            self._answer = self._answer + self._read(added) - self._read(removed)
        else:
            self._answer = self._read(atoms)
        self._last = atoms
        return self._answer

    def _read(self, atoms: np.ndarray) -> np.ndarray:
        lengths = self._lengths[atoms]
        set_ids = self._holders[concat_ranges(self._starts[atoms], lengths)]
        return np.bincount(
            set_ids, np.repeat(self._weights[atoms], lengths), len(self._answer)
        ).astype(np.int64)


def join_sets(
    sets: SetCollection, is_probe: np.ndarray, is_indexed: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, indexed) set pairs with Jaccard similarity of at least `percent`. Each pair appears once."""
    set_ids = sets.owners
    min_sizes = -(-percent * sets.sizes // 100)
    in_prefix = sets.reaches >= min_sizes[set_ids]
    index = BlockIndex(sets, is_indexed[set_ids] & in_prefix)
    overlap_counter = OverlapCounter(sets, is_indexed[set_ids])
    matches = [np.empty(0, np.int64)] * len(sets.sizes)
    for probe_id in np.flatnonzero(is_probe):
        entries = np.arange(*sets.offsets[probe_id : probe_id + 2])
        size = sets.sizes[probe_id]
        prefix = entries[in_prefix[entries]]
        candidates = index.probe(
            sets.atoms[prefix], sets.reaches[prefix], size, min_sizes[probe_id]
        )
        candidates = (
            candidates[candidates < probe_id] if is_indexed[probe_id] else candidates
        )
        if len(candidates):
            overlaps = overlap_counter.of(sets.atoms[entries])[candidates]
            matches[probe_id] = candidates[
                100 * overlaps >= percent * (size + sets.sizes[candidates] - overlaps)
            ]
    return np.repeat(np.arange(len(matches)), list(map(len, matches))), np.concatenate(
        matches
    )

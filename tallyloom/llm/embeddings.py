"""Detect near-duplicate embeddings with lattice-based locality-sensitive hashing (LSH).

Each vector is hashed to a home cell in every hash table and also probes a few neighbouring cells. Identical vectors
are deduplicated by a 128-bit digest. Only ids are grouped by cell, so shuffle cost up to this point is independent of
the embedding dimension. A single join then fetches the candidate vectors, and cosine similarity is verified per cell.
Oversized cells are split into tiles of bounded size. Each link is counted only in the first cell where its endpoints
collide, and tasks return link counts and a spanning forest instead of the pairs.

Vectors in an oversized cell are first compared with their centroid. Those within half the threshold angle of it are
guaranteed to link with each other, so they form a clique that only needs comparing with the remaining vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.batches import (
    run_start_mask,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_by_rows,
    rebatch_by_key,
)
from tallyloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_cliques,
    summarise_links,
)
from tallyloom.llm.corpus import deduplicate_by_id, hint_shuffle_join, store, stored
from tallyloom.llm.lattice import LatticeHash
from tallyloom.operators.skew import lookup_join, salted_join
from tallyloom.runtime import get_parallelism

STRIPE_VECTORS = 256

_HASHED_ROWS = 128
_SMALLEST_RADIUS = 1e-4
# Centroids are summed in fixed point at this resolution, so that they don't depend on row order.
_MEAN_STEP = 2**-20
_ROUNDING_MARGIN = 1e-9


def link_similar_vectors(
    vectors: DataFrame, *, threshold: float = 0.98, hashing: LatticeHash = LatticeHash()
) -> DataFrame:
    """Link rows with the same `label` whose `embedding`s have a cosine similarity of at least `threshold`.

    The output has `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` (true
    for the row with that id). Every link is verified in double precision, either directly or through the similarity
    of both endpoints to a common centroid. The default hashing has over 99% recall for pairs exactly at the threshold,
    and higher recall above it.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or has a non-finite
    value. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the vector that sorts
    last, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    deduplicated_df = deduplicate_by_id(
        vectors.select(col("vec_id").cast("bigint"), "label", "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest = struct(
        *[
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    # The blocking key prevents comparisons between vectors with different labels or dimensions.
    blocking_key = xxhash64("label", size("embedding")).alias("group")
    valid_df = deduplicated_df.filter(is_valid).select(
        col("vec_id").alias("id"), digest.alias("digest"), blocking_key, "embedding"
    )
    with stored(_hash_distinct_vectors(valid_df, threshold, hashing)) as distinct:
        digests = deduplicated_df.select(
            "vec_id", when(is_valid, digest).alias("digest")
        )
        with_copies = lookup_join(
            digests, distinct.filter("copies > 1").drop("cells"), "digest"
        )
        members = store(
            with_copies.select("vec_id", coalesce("id", "vec_id").alias("id"), "copies")
        )
        candidate_cells = store(_find_candidate_cells(distinct, hashing))
        oversized_cells = candidate_cells.filter(col("visitors") > STRIPE_VECTORS)
        with stored(
            lookup_join(_explode_cells(distinct), oversized_cells, "cell", "inner")
        ) as oversized_members:
            cliques = store(
                _find_cliques(
                    deduplicated_df.selectExpr("vec_id as id", "embedding"),
                    oversized_members,
                    threshold,
                )
            )
            candidate_cells = store(
                _with_largest_clique(candidate_cells, oversized_members, cliques)
            )
        candidates = store(_assign_stripes(distinct, candidate_cells, cliques))
    candidate_vectors = deduplicated_df.select(
        col("vec_id").alias("id"), blocking_key, "embedding"
    ).join(hint_shuffle_join(candidates), "id")
    verify = partial(_verify_candidates, threshold=threshold, hashing=hashing)
    links = store(
        map_batches(
            _tiles(candidate_vectors, hashing), verify, LINK_SUMMARY_SCHEMA
        ).union(summarise_cliques(cliques))
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return assign_components(members, links).select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _hash_distinct_vectors(
    vectors: DataFrame, threshold: float, hashing: LatticeHash
) -> DataFrame:
    """Return one row per `digest`, with its smallest `id`, its number of `copies` and its home and probe `cells`."""
    radius = max((2 - 2 * threshold) ** 0.5, _SMALLEST_RADIUS)

    def compute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                for chunk in slice_by_rows(
                    [batch.filter(lengths == length)], _HASHED_ROWS
                ):
                    values, norms = _scale_embeddings(chunk["embedding"])
                    cells = hashing.cells(
                        values.reshape(-1, length) / norms[:, None], radius
                    )
                    cells += chunk["group"].to_numpy()[:, None, None]
                    yield [
                        chunk["id"],
                        chunk["digest"],
                        to_list_array(
                            cells.ravel(), np.full(len(chunk), cells[0].size)
                        ),
                    ]

    return (
        map_batches(
            vectors,
            compute_cells,
            f"{vectors.select('id', 'digest').schema.toDDL()}, cells array<bigint>",
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            min_by("cells", "id").alias("cells"),
        )
    )


def _explode_cells(distinct: DataFrame) -> DataFrame:
    return distinct.select("*", posexplode("cells").alias("slot", "cell")).drop(
        "digest", "cells"
    )


def _find_candidate_cells(distinct: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return each `cell` that is some vector's home cell and has multiple entries, with their count as `visitors`."""
    return (
        _explode_cells(distinct)
        .groupBy("cell")
        .agg(
            count("*").alias("visitors"),
            bool_or(col("slot") % (hashing.probes + 1) == 0).alias("inhabited"),
        )
        .filter("inhabited and visitors > 1")
        .drop("inhabited")
    )


def _find_cliques(
    vectors: DataFrame, oversized_members: DataFrame, threshold: float
) -> DataFrame:
    """Return `id` and `copies` for vectors near the centroid of their largest cell, with that cell as the `clique`."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_rows(batches, _HASHED_ROWS):
            (values, norms), lengths = (
                _scale_embeddings(batch["embedding"]),
                batch["embedding"].value_lengths().to_numpy(),
            )
            yield [
                batch["id"],
                batch["copies"],
                batch["clique"],
                to_list_array(values / np.repeat(norms, lengths), lengths),
            ]

    largest_cells = store(
        oversized_members.groupBy("id", "copies").agg(
            F.max(struct("visitors", "cell"))["cell"].alias("clique")
        )
    )
    schema = "id bigint, copies bigint, clique bigint, unit array<double>"
    unit_vectors = map_batches(
        lookup_join(vectors, largest_cells, "id", "inner"), normalise, schema
    )
    centroids = store(
        unit_vectors.select("clique", posexplode("unit").alias("axis", "value"))
        .groupBy("clique", "axis")
        .agg(F.sum((col("value") / _MEAN_STEP).cast("bigint")).alias("steps"))
        .groupBy("clique")
        .agg(sort_array(collect_list(struct("axis", "steps")))["steps"].alias("mean"))
    )
    min_cosine = ((1 + threshold) / 2) ** 0.5 + _ROUNDING_MARGIN
    is_near_centroid = _dot("unit", "mean") > min_cosine * sqrt(_dot("mean", "mean"))
    return (
        lookup_join(unit_vectors, centroids, "clique")
        .filter(is_near_centroid)
        .select("id", "copies", "clique")
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _with_largest_clique(
    candidate_cells: DataFrame, oversized_members: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Add each cell's `largest` clique, if any, and the stripe counts for it (`inner`) and other vectors (`outer`)."""
    clique_sizes = (
        lookup_join(oversized_members, cliques.drop("copies"), "id", "inner")
        .groupBy("cell", "clique")
        .count()
    )
    largest_cliques = store(
        clique_sizes.groupBy("cell").agg(
            F.max(struct("count", "clique")).alias("share")
        )
    )
    largest_size = coalesce("share.count", lit(0))
    return candidate_cells.join(largest_cliques, "cell", "left").select(
        "cell",
        col("share.clique").alias("largest"),
        ceil(largest_size / STRIPE_VECTORS).alias("inner"),
        ceil((col("visitors") - largest_size) / STRIPE_VECTORS).alias("outer"),
    )


def _assign_stripes(
    distinct: DataFrame, candidate_cells: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return candidate ids. `visits` maps each colliding slot to its cell, stripe and number of stripes to compare.

    A cell's inner stripes are numbered last and are compared only with its outer stripes. A vector without a `clique`
    is treated as a singleton clique.
    """
    id_hash = xxhash64("id")
    inner = col("inner")
    outer = col("outer")
    is_inner = col("clique") == col("largest")
    stripe = when(is_inner, outer + pmod(id_hash, inner)).otherwise(
        pmod(id_hash, outer)
    )
    assignment = struct(
        "cell",
        stripe.alias("stripe"),
        when(is_inner, outer).otherwise(outer + inner).alias("faced"),
    )
    return (
        salted_join(
            _explode_cells(lookup_join(distinct, cliques.drop("copies"), "id")),
            candidate_cells,
            "cell",
        )
        .groupBy("id", "copies", coalesce("clique", "id").alias("clique"))
        .agg(map_from_entries(collect_list(struct("slot", assignment))).alias("visits"))
    )


def _tiles(visitors: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Replicate each candidate cell's vectors into one tile per pair of stripes to compare, and partition by tile."""
    slots = sequence(lit(0), lit(hashing.tables * (hashing.probes + 1) - 1))
    # For slots without a collision, use the vector's own id as a placeholder cell.
    cells = transform(
        slots, lambda slot: coalesce(try_element_at("visits", slot)["cell"], "id")
    )
    return (
        visitors.withColumn("cells", cells)
        .select("*", explode("visits").alias("slot", "visit"))
        .select(
            "id", "copies", "clique", "group", "embedding", "cells", "slot", "visit.*"
        )
        .filter("faced > 0")
        .withColumn("facing", explode(sequence(lit(0), col("faced") - 1)))
        .withColumn(
            "tile",
            xxhash64("cell", least("stripe", "facing"), greatest("stripe", "facing")),
        )
        .drop("cell", "faced")
        .repartition(get_parallelism(visitors.sparkSession), "tile")
        .sortWithinPartitions("tile", "group")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, hashing: LatticeHash
) -> Iterator[list]:
    for batch in rebatch_by_key(batches, "tile", 2 * STRIPE_VECTORS):
        ids, cliques, stripes, paired_stripes = (
            batch[name].to_numpy() for name in ("id", "clique", "stripe", "facing")
        )
        tables, probes = np.divmod(batch["slot"].to_numpy(), hashing.probes + 1)
        values, norms = _scale_embeddings(batch["embedding"])
        offsets = lengths_to_offsets(batch["embedding"].value_lengths())
        tile_starts = np.flatnonzero(
            run_start_mask(batch["tile"].to_numpy())
            | run_start_mask(batch["group"].to_numpy())
        )

        pairs = []
        for start, end in pairwise([*tile_starts.tolist(), len(batch)]):
            tile = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            pairs.append(
                start
                + np.argwhere(
                    tile @ tile.T / np.outer(norms[start:end], norms[start:end])
                    >= threshold
                )
            )
        left, right = np.concatenate(pairs).T
        is_candidate = (
            (probes[left] == 0)
            & (paired_stripes[left] == stripes[right])
            & (cliques[left] != cliques[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]

        # Count each pair only at its first collision: ordered by table, then with the smaller id's home cell first.
        cells = (
            batch["cells"].flatten().to_numpy().reshape(len(batch), hashing.tables, -1)
        )
        for table in range(hashing.tables):
            in_left_cell = (cells[left, table, :1] == cells[right, table]).any(axis=1)
            in_right_cell = (cells[right, table, :1] == cells[left, table]).any(axis=1)
            collided_earlier = in_left_cell & (table < tables[left])
            collided_earlier |= in_right_cell & (
                table < tables[left] + (ids[right] < ids[left])
            )
            left = left[~collided_earlier]
            right = right[~collided_earlier]
        yield summarise_links(ids, batch["copies"].to_numpy(), left, right)


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two so squaring can't overflow, and return the flattened values and norms."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = np.ldexp(
        values,
        -np.repeat(np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths),
    )
    return values, np.sqrt(np.add.reduceat(values**2, starts))

"""An exact Jaccard similarity self-join on word shingles.

Each step reduces the work for the next without introducing false negatives:

1. Deduplicate documents with identical shingle sets, keeping the lowest id as the representative.
2. Count corpus-wide frequencies for the shingles in a fraction of the hash space. Prune any set with too many unique
   shingles to reach the similarity threshold, which eliminates most of a corpus.
3. Count all shingles of the remaining sets. Merge shingles that occur in exactly the same sets into one weighted
   token (an "atom"), and order atoms by ascending frequency so that common passages stay out of the prefixes.
4. Group similar sets into "families" and generate candidate family pairs by prefix filtering, so a thousand
   near-duplicates produce one index entry instead of half a million candidate pairs.
5. Compare each set in a large family with the family's centre, the atoms that occur in most of its sets. Sets close
   enough to the centre that any two must match form a clique, whose link counts need no pairwise comparison.
6. Split candidate family pairs into tiles of bounded size. `set_relations` joins each tile with a block-skipping
   index, computing each set's overlaps incrementally from those of the preceding similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.batches import (
    TextBuffer,
    run_start_mask,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    rebatch_by_key,
)
from tallyloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_cliques,
    summarise_links,
)
from tallyloom.llm.corpus import deduplicate_by_id, hint_shuffle_join, store, stored
from tallyloom.llm.hashing import ascii_lower, ngram_hashes, span_hashes, word_spans
from tallyloom.llm.set_relations import SetCollection, join_sets
from tallyloom.operators.skew import lookup_join, salted_join
from tallyloom.runtime import get_parallelism

# Approximate limits on the sets and atoms per stripe (a hash bucket of a family). A tile pairs two stripes.
STRIPE_SETS = 256
STRIPE_ATOMS = 250_000

# Step 2 samples this multiple of the fraction of shingles that may go unmatched in a linked set.
_SCREEN_MARGIN = 1.3
_JOINED_ROWS = 64


def link_similar_documents(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of `shingle_words` words, with A-Z lowercased.
    A shorter text is a single shingle. Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `n_links` (the number of other documents directly linked) for each document.

    Null texts and texts without words have an empty set and are never linked. Rows with a null id are never linked
    either. Rows are deduplicated by id, keeping the text that sorts last. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    sample_fraction = min(_SCREEN_MARGIN * (100 - percent) / 100, 1)
    with stored(
        _compute_shingles(texts, shingle_words, sample_fraction, ["doc_id"])
    ) as profiles:
        members = store(_with_representative(profiles))
        candidate_texts = texts.join(
            hint_shuffle_join(
                store(_filter_candidate_sets(profiles, members, percent))
            ),
            "doc_id",
        )
    with stored(
        _compute_shingles(candidate_texts, shingle_words, 1, ["doc_id", "copies"])
    ) as shingled:
        sets = store(
            _assign_families(shingled.withColumnRenamed("doc_id", "id"), percent)
        )
    cliques = store(_find_cliques(sets, percent))
    tiles = _tiles(_assign_stripes(sets, cliques), percent)
    tile_links = map_batches(
        tiles, partial(_join_tiles, percent=percent), LINK_SUMMARY_SCHEMA
    )
    links = store(tile_links.union(summarise_cliques(cliques)))
    return assign_components(members, links).select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def _compute_shingles(
    texts: DataFrame, shingle_words: int, share: float, carry: list[str]
) -> DataFrame:
    """Compute each set's `size` and `digest`, and its `shingles` in the lowest `share` of the hash space."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def profile_batch(texts: TextBuffer) -> list:
        sets = list(_shingle_sets(texts, shingle_words))
        sampled = [
            hashes[: np.searchsorted(hashes, max_hash, side="right")] for hashes in sets
        ]
        shingles = to_list_array(
            np.concatenate(sampled).view(np.int64), list(map(len, sampled))
        )
        return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), shingles]

    return map_texts(
        texts,
        col("text"),
        profile_batch,
        "size bigint, digest binary, shingles array<bigint>",
        carry,
    )


def _shingle_sets(texts: TextBuffer, shingle_words: int) -> Iterator[np.ndarray]:
    starts, ends = word_spans(texts)
    word_hashes = span_hashes(ascii_lower(texts.data), starts, ends)
    word_counts = texts.count(starts)
    shingles, shingle_starts = ngram_hashes(word_hashes, word_counts, shingle_words)
    offsets = lengths_to_offsets(word_counts)
    for hashes, offset, count in zip(
        np.split(shingles, np.searchsorted(shingle_starts, offsets[1:-1])),
        offsets,
        word_counts,
    ):
        if 0 < count < shingle_words:
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes[offset : offset + count])],
                np.uint64,
            )
        hashes = np.sort(hashes)
        yield hashes[run_start_mask(hashes)]


def _with_representative(profiles: DataFrame) -> DataFrame:
    """Return each document's `size`, the lowest `id` with an identical set, and that set's number of `copies`."""
    is_comparable = col("doc_id").isNotNull() & (col("size") > 0)
    digests = profiles.select(
        "doc_id", "size", when(is_comparable, col("digest")).alias("digest")
    )
    groups = (
        digests.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    return salted_join(
        digests, store(groups.filter("copies > 1")), "digest", "left"
    ).select(
        "doc_id",
        "size",
        coalesce("id", "doc_id").alias("id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _filter_candidate_sets(
    profiles: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Keep the representatives that can still reach the threshold after discounting their unique sampled shingles."""
    unique_counts = (
        profiles.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unique"))
    )
    can_match = 100 * (col("size") - coalesce("unique", lit(0))) >= percent * col(
        "size"
    )
    representatives = members.filter("doc_id = id and size > 0")
    return (
        representatives.join(unique_counts, "doc_id", "left")
        .filter(can_match)
        .select("doc_id", "copies")
    )


def _assign_families(shingled: DataFrame, percent: int) -> DataFrame:
    """Return the sets with a non-empty prefix, along with their `atoms` and `family`.

    The family key hashes the lowest id of any set containing one of the member's prefix atoms with the member's log2
    size bucket. Any grouping would give the same links; this one keeps near-duplicates together.
    """
    postings = shingled.select(
        "id", "size", "copies", explode("shingles").alias("atom")
    )
    posting_aggs = [
        F.count("*").alias("holders"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("signature"),
    ]
    atoms = store(
        postings.groupBy("atom")
        .agg(*posting_aggs)
        .filter("holders > 1")
        .groupBy("holders", "first", "signature")
        .agg(F.min("atom").alias("atom"), F.count("*").alias("weight"))
        .drop("signature")
    )
    by_frequency_desc = Window.partitionBy("id").orderBy(desc("holders"), "atom")
    suffix_weight = F.sum("weight").over(
        by_frequency_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_join(postings, atoms, "atom")
        .withColumn("remaining", suffix_weight)
        .withColumn("reach", expr(f"{100 + percent} * remaining div {percent} - size"))
        .groupBy("id", "size", "copies")
        .agg(
            collect_list(struct("atom", "weight", "reach")).alias("atoms"),
            F.min(when(_in_prefix(percent), col("first"))).alias("family"),
        )
        .filter("family is not null")
        .withColumn("family", xxhash64("family", floor(log2("size"))))
    )


def _in_prefix(percent: int) -> Column:
    return 100 * col("reach") >= percent * col("size")


def _find_cliques(sets: DataFrame, percent: int) -> DataFrame:
    """Return the `id` and `copies` of sets near a large family's centre, with a `clique` key derived from the centre.

    Two sets containing a and b of the centre's c shingles share at least a + b - c. Each member's contribution to that
    bound, a - c / 2, covers its part of the required overlap, so any two members are linked.
    """
    large_families = store(
        sets.groupBy("family").count().filter(col("count") > STRIPE_SETS)
    )
    postings = (
        lookup_join(sets, large_families, "family", "inner")
        .select("*", inline("atoms"))
        .drop("atoms", "reach")
    )
    atom_counts = postings.groupBy("family", "count", "atom", "weight").agg(
        F.count("*").alias("holders")
    )
    centre_atoms = store(
        atom_counts.filter("2 * holders > count").select("family", "atom", "weight")
    )
    centre_aggs = F.sum("weight").alias("centre_size"), bit_xor("atom").alias("clique")
    overlaps = (
        lookup_join(
            postings, centre_atoms.drop("weight"), ["family", "atom"], "left_semi"
        )
        .groupBy("id", "size", "copies", "family")
        .agg(F.sum("weight").alias("held"))
    )
    return (
        lookup_join(
            overlaps, centre_atoms.groupBy("family").agg(*centre_aggs), "family"
        )
        .filter(f"{100 + percent} * (2 * held - centre_size) >= {2 * percent} * size")
        .select("id", "copies", "clique")
    )


def _assign_stripes(sets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Make each `clique` a separate family, then add each family's number of `stripes` and each set's `stripe`."""
    sets = lookup_join(sets, cliques.drop("copies"), "id").withColumn(
        "family", coalesce("clique", "family")
    )
    num_stripes = ceil(
        greatest(F.count("*") / STRIPE_SETS, F.sum(size("atoms")) / STRIPE_ATOMS)
    )
    families = store(sets.groupBy("family").agg(num_stripes.alias("stripes")))
    return store(
        salted_join(sets, families, "family").withColumn(
            "stripe", pmod(xxhash64("id"), "stripes")
        )
    )


def _candidate_family_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the family pairs (`left` <= `right`) that may contain a link, including self-pairs except for cliques."""
    family = struct("family", "stripes")
    prefix_index = store(
        sets.select(family.alias("left"), "size", inline("atoms"))
        .filter(_in_prefix(percent))
        .groupBy("atom", "left")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    # The smaller set of a linked pair has reach >= size, so one side of the join needs only this shorter prefix.
    short_prefix_index = prefix_index.filter("reach >= size").toDF(
        "atom", "right", "right_size", "right_reach"
    )
    return (
        salted_join(prefix_index, short_prefix_index, "atom")
        .filter("`left` != `right` and size <= right_reach and right_size <= reach")
        .select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        .union(sets.filter("clique is null").select(family, family))
        .distinct()
    )


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Build a tile per stripe pair of candidate families, flagging one side `probing` and the other `indexed`."""

    def explode_stripes(side: str) -> Column:
        stripe_ids = sequence(lit(0), col(f"{side}.stripes") - 1)
        return explode(
            transform(
                stripe_ids,
                lambda stripe: struct(col(f"{side}.family"), stripe.alias("stripe")),
            )
        )

    left = col("left")
    right = col("right")
    side = col("side")
    tile_assignments = (
        _candidate_family_pairs(sets, percent)
        .withColumn("left", explode_stripes("left"))
        .withColumn("right", explode_stripes("right"))
        .filter(left <= right)
        .withColumn("side", explode(array_distinct(array(left, right))))
        .withColumns(
            {
                "tile": xxhash64(left, right),
                "probing": side == left,
                "indexed": side == right,
            }
        )
        .select("tile", "probing", "indexed", "side.*")
    )
    return (
        salted_join(store(tile_assignments), sets, ["family", "stripe"])
        .select("tile", "probing", "indexed", "id", "size", "copies", "atoms")
        .repartition(get_parallelism(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", "size", "id")
    )


def _join_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[list]:
    for batch in rebatch_by_key(batches, "tile", _JOINED_ROWS):
        entries = batch["atoms"].flatten()
        counts = batch["atoms"].value_lengths().to_numpy()
        # Small tiles share a batch, so namespace atoms by tile to prevent cross-tile matches.
        atom_keys = entries.field("atom").to_numpy() ^ np.repeat(
            batch["tile"].to_numpy(), counts
        )
        _, first_indices, atom_ids = np.unique(
            atom_keys, return_index=True, return_inverse=True
        )
        reaches = entries.field("reach").to_numpy()
        weights = entries.field("weight").to_numpy()[first_indices]
        sets = SetCollection(
            batch["size"].to_numpy(),
            lengths_to_offsets(counts),
            atom_ids,
            reaches,
            weights,
        )
        links = join_sets(
            sets, np.asarray(batch["probing"]), np.asarray(batch["indexed"]), percent
        )
        yield summarise_links(
            batch["id"].to_numpy(), batch["copies"].to_numpy(), *links
        )

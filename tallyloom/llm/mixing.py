"""Weighted source mixing using Sainte-Laguë apportionment, implemented entirely with DataFrame operations.

The mix is a sequence of slots (seats, in apportionment terms), each holding one block of `block_words` words. A
source's quotients are its target divided by 1, 3, 5 and so on, and seats are assigned in descending quotient order.
Consecutive seats form a shard, so every shard has a whole number of blocks from each source, close to that source's
share. Each source's documents are then concatenated in a seeded order, repeated once per allowed epoch, and its seats
are filled with blocks from the start of that sequence.

Sources, quotients and documents are all sorted with range partitioning, so there is no limit on their number and a
single source may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sign,
    split,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import WORD_PATTERN, hint_shuffle_join, store
from tallyloom.operators.numbering import number_rows, running_total
from tallyloom.operators.ordering import descending
from tallyloom.operators.skew import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

_CLAIMS_PER_ROW = 1_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    `documents` has one row per input row: `doc_id`, `source`, `size`, `source_size`, `target` and `taken`.
    `pieces` assigns a word range (`first_word`, `words`) of a `doc_id` and `epoch` to a `shard` and `seat`.
    `quotas` has the number of `blocks` for each `shard` and `source`.
    """

    documents: DataFrame
    pieces: DataFrame
    quotas: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 256,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` times the corpus word count across sources by weight.

    `weights` maps sources to weights; unlisted sources are excluded. If it is a sequence, its values are assigned
    cyclically to the sources in code point order, nulls last. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed to the other sources by weight. Each source meets its target to within about
    one block, and the document in which its last block ends is truncated.

    Null text has size 0 and is never sampled. All rows are counted, including duplicates and rows with a null id.
    Quotient ties go to the source that sorts first, and the result is deterministic for a given seed. Empty input
    returns empty DataFrames.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or min(*weight_values, max_epochs, block_words, shard_blocks) <= 0
        or budget < 0
    ):
        raise ValueError(
            "weights, epochs and the sizes of blocks and shards must be positive, the budget not negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    sort_key = xxhash64(lit(seed), "doc_id")
    doc_sizes = store(
        docs.select(
            "doc_id", "source", word_count.alias("size"), sort_key.alias("draw")
        )
    )
    sources = _compute_source_weights(doc_sizes, weights)
    sum_cols = "rows", "source_size", when(F.col("weight") > 0, F.col("source_size"))
    num_rows, total_words, available_words = sources.agg(
        *[coalesce(F.sum(col), lit(0)) for col in sum_cols]
    ).first()
    target_words = min(budget * total_words, max_epochs * available_words)
    sources = _with_targets(sources, target_words, max_epochs)
    seats = _apportion_blocks(sources, target_words, block_words).withColumn(
        "shard", expr(f"seat div {shard_blocks}")
    )

    # The end offset across all concatenated sources uniquely identifies each non-empty document.
    doc_offsets = running_total(
        doc_sizes, ["source", "draw", "doc_id", "size"], "size", "end", rows=num_rows
    )
    doc_offsets = store(lookup_join(doc_offsets, sources, "source", match_nulls=True))
    pieces = _split_into_blocks(doc_offsets, max_epochs, block_words).join(
        seats, ["source_no", "block"]
    )
    sampled_counts = pieces.groupBy("end", "size").agg(F.sum("words").alias("taken"))
    return MixPlan(
        documents=doc_offsets.join(sampled_counts, ["end", "size"], "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        ),
        pieces=pieces.select("shard", "seat", "doc_id", "epoch", "first_word", "words"),
        quotas=seats.groupBy("shard", "source_no")
        .agg(count("*").alias("blocks"))
        .join(sources, "source_no")
        .select("shard", "source", "blocks"),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per epoch in which it is sampled. Document ids must be unique.

    Partially sampled text is truncated after its last sampled word. Rows with a null id or no words are dropped.
    """
    size, taken = F.col("size"), F.col("taken")
    allocations = plan.documents.filter(taken > 0).select(
        F.col("doc_id").alias("__doc"),
        expr("taken div size").alias("__whole"),
        (taken % size).alias("__rest"),
    )
    # Splitting at word ends preserves whitespace, so joining the leading words gives an exact prefix of the text.
    words = split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    prefix = when(
        F.col("__rest") > 0,
        array_join(F.slice(words, 1, F.col("__rest").cast("int")), ""),
    )
    copy_number = explode(
        sequence(lit(1), F.col("__whole") + sign("__rest").cast("bigint"))
    )
    return (
        docs.join(hint_shuffle_join(allocations), F.col("doc_id") == F.col("__doc"))
        .withColumn("__copy", copy_number)
        .withColumn(
            "text",
            when(F.col("__copy") <= F.col("__whole"), F.col("text")).otherwise(prefix),
        )
        .drop("__copy", *allocations.columns)
    )


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's `source_no`, `weight`, `rows`, `source_size` and starting word offset `source_start`."""
    totals = store(
        doc_sizes.groupBy("source").agg(
            count("*").alias("rows"), F.sum("size").alias("source_size")
        )
    )
    num_sources = totals.count()
    numbered = number_rows(totals, "source", "source_no", rows=num_sources)
    return store(
        running_total(
            numbered, "source", "source_size", "source_end", rows=num_sources
        ).withColumns(
            {
                "weight": _source_weight(weights),
                "source_start": F.col("source_end") - F.col("source_size"),
            }
        )
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        (F.col("source_no") % len(weights)).cast("int")
    ]


def _with_targets(
    sources: DataFrame, target_words: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    capacity = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (target_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(capacity.cast("double"), level * F.col("weight"))
            )
        level = next_level


def _apportion_blocks(
    sources: DataFrame, target_words: float, block_words: int
) -> DataFrame:
    """Assign each `seat` to a `source_no`, with `block` as the seat's zero-based index within that source."""
    num_seats = -int(-target_words // block_words)
    active_sources = sources.filter("target > 0")
    # Rounding costs each source at most half a seat, so padding the total by that much covers every winning quotient.
    max_blocks = (
        ceil(
            F.col("target")
            * ((num_seats + active_sources.count() / 2) / (target_words or 1))
        )
        + 1
    )
    last_block = least(F.col("first") + _CLAIMS_PER_ROW, max_blocks) - 1
    candidates = store(
        active_sources.select(
            "source_no",
            "target",
            _explode_range(lit(0), max_blocks - 1, _CLAIMS_PER_ROW).alias("first"),
        )
        .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .select(
            "source_no",
            "target",
            _explode_range(F.col("first"), last_block).alias("block"),
        )
    )
    sort_keys = [descending(F.col("target") / (2 * F.col("block") + 1)), "source_no"]
    return (
        number_rows(candidates, sort_keys, "seat")
        .filter(F.col("seat") < num_seats)
        .drop("target")
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents at the block boundaries of their source's word sequence, repeated for `max_epochs` epochs."""
    start = F.col("start")
    size = F.col("size")
    block_start = F.col("block") * block_words
    first_word = greatest(block_start - start, lit(0))
    return (
        doc_offsets.filter(size > 0)
        .withColumn("epoch", _explode_range(lit(0), lit(max_epochs - 1)))
        .withColumn(
            "start",
            F.col("epoch") * F.col("source_size")
            + F.col("end")
            - size
            - F.col("source_start"),
        )
        .withColumn(
            "block",
            _explode_range(
                expr(f"start div {block_words}"),
                expr(f"(start + size - 1) div {block_words}"),
            ),
        )
        .withColumns(
            {
                "first_word": first_word,
                "words": least(block_start + block_words - start, size) - first_word,
            }
        )
    )


def _explode_range(first: Column, last: Column, step: int = 1) -> Column:
    return explode(sequence(first, last, lit(step)))

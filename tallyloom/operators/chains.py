"""Transitive resolution of replacement mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallyloom.functions.names import col
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import checkpoint

DOUBLINGS_PER_PASS = 3


def resolve_chains(replacements: DataFrame) -> DataFrame:
    """Resolve each source value of a two-column mapping, returning `start`, `final`, `hops` and `circular`.

    A path terminates at a value that is unmapped or maps to itself. Paths that reach a cycle are `circular`
    and have null `final` and `hops`. Each pointer-doubling step joins every unresolved path to the path from
    its current endpoint, so a chain of n hops takes log2(n) joins. Paths terminate at every length up to the
    longest, so if a pass resolves none, all remaining paths are circular.
    """
    paths = (
        replacements.toDF("start", "final")
        .filter(F.col("start") != F.col("final"))
        .withColumns({"hops": lit(1).cast("bigint"), "circular": lit(True)})
    )
    unresolved_count = None
    while True:
        for _ in range(DOUBLINGS_PER_PASS):
            paths = _double_pointers(paths)
        paths = checkpoint(paths)
        previous_count = unresolved_count
        unresolved_count = paths.filter("circular").count()
        if unresolved_count in (0, previous_count):
            break
    is_resolved = ~F.col("circular")
    return paths.withColumns(
        {name: when(is_resolved, F.col(name)) for name in ("final", "hops")}
    )


def _double_pointers(paths: DataFrame) -> DataFrame:
    next_paths = paths.toDF("via", "onward_final", "onward_hops", "onward_circular")
    return paths.join(next_paths, F.col("final") == F.col("via"), "left").select(
        "start",
        coalesce("onward_final", "final").alias("final"),
        (F.col("hops") + coalesce("onward_hops", lit(0))).alias("hops"),
        coalesce("onward_circular", lit(False)).alias("circular"),
    )


def replace_transitively(
    df: DataFrame, column: str, replacements: DataFrame, name: str
) -> DataFrame:
    """Add the fully resolved value of `column` as `name`, along with its `hops` count and `circular` flag."""
    resolved_df = resolve_chains(replacements).toDF(column, name, "hops", "circular")
    is_unmapped = F.col("circular").isNull()
    return lookup_join(df, resolved_df, column).withColumns(
        {
            name: when(is_unmapped, col(column)).otherwise(col(name)),
            "hops": when(is_unmapped, 0).otherwise(F.col("hops")),
            "circular": coalesce("circular", lit(False)),
        }
    )

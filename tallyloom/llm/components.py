"""Cluster near-duplicates into connected components of verified links, without enumerating a dense group's pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyloom.llm.corpus import store
from tallyloom.operators.skew import lookup_join, salted_join

LINK_SUMMARY_SCHEMA = "id bigint, links bigint, root bigint"


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Summarise the links found within one task as the columns of LINK_SUMMARY_SCHEMA.

    For each linked row, return its id, the total `copies` of its neighbours, and the smallest id reachable within the
    task. This single edge per row preserves the connectivity of the full set of links.
    """
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    return [
        column[link_counts > 0]
        for column in (ids, link_counts.astype(np.int64), min_ids[root])
    ]


def summarise_cliques(members: DataFrame) -> DataFrame:
    """Summarise rows of `id`, `copies` and `clique` as LINK_SUMMARY_SCHEMA. All pairs in a clique count as linked."""
    totals = store(
        members.groupBy("clique").agg(
            F.sum("copies").alias("total"), F.min("id").alias("root")
        )
    )
    return lookup_join(members, totals, "clique").selectExpr(
        "id", "total - copies as links", "root"
    )


def assign_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to rows that hold the `id` of their first copy and the number of `copies`.

    `links` is a materialised LINK_SUMMARY_SCHEMA table over those ids. A row's exact duplicates count as links.
    """
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    return salted_join(
        members, store(totals.join(components, "id", "left")), "id", "left"
    ).withColumns(
        {
            "n_links": coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1,
            "component_id": coalesce("component_id", "id"),
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its smallest reachable id as `component_id`, omitting roots.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014). The number of iterations is
    logarithmic in the longest path, and the edge count never grows. Neighbourhoods are aggregated or joined with
    salting, never collected, and every iteration is materialised.
    """
    node = greatest(*links.columns).alias("node")
    parent = least(*links.columns).alias("parent")
    edges = store(links.select(node, parent).filter("node != parent").distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        with_grandparent = salted_join(
            edges,
            _min_parents(edges).withColumnRenamed("node", "parent"),
            "parent",
            "left",
        )
        large_star_edges = store(
            with_grandparent.select(
                "node", coalesce("least", "parent").alias("parent")
            ).distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        with_min_parent = salted_join(
            large_star_edges, _min_parents(large_star_edges), "node"
        )
        edges = store(
            with_min_parent.select(
                child.alias("node"), col("least").alias("parent")
            ).distinct()
        )
    return edges.withColumnRenamed("parent", "component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    is_non_leaf_child = (F.sum("is_child") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_non_leaf_child.alias("loose"))
        .filter("loose")
        .count()
        == 0
    )

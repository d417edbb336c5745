"""Pure-Python reference implementations and edge-case texts for the tests."""

import re
from collections.abc import Iterable

import pyarrow.parquet as pq

from tests.support import data_folder

# All of these texts are synthetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "\x00\x00 a\x00 a",
    "12345 678 ... !!!",
    "no break　wide line\x85next\x1cfield",
    "Ünï çödé 한국어 텍스트 😀👩‍👩‍👧 İstanbul ǅ",
    "a" * 3_000,
    "ab " * 2_000,
]


def read_sample_rows(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        f"{data_folder(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    adjacency = {node: set() for node in node_ids}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return {node: (len(adjacency[node]), component_ids[node]) for node in adjacency}

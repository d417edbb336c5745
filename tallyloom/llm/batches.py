"""Arrow batches inside tasks: cut to a bounded size, and seen as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyloom.functions.names import as_columns

SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings laid end to end: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """A view of a string or binary column. Null reads as empty."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """Each string's number of bytes."""
        return np.diff(self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The string that each position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each string."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the maximal runs of marked bytes. No run crosses from one string to the next."""
        joined = np.zeros(len(mask) + 1, bool)
        joined[1:-1] = mask[1:] & mask[:-1]
        joined[self.offsets] = False
        return (
            np.flatnonzero(mask & ~joined[:-1]),
            np.flatnonzero(mask & ~joined[1:]) + 1,
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Copies of stretches of the bytes, which may overlap."""
        return TextBuffer(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.Array:
        """The strings as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions below `size` that lie in any range [start, end)."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    stretches = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(stretches)) % 2 == 1, stretches)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the first item and of every item that differs from the one before."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column that deals the values out in turn."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose `column` holds at most `size` bytes plus one value."""
    for batch in batches:
        cuts = np.flatnonzero(
            run_start_mask(TextBuffer.of(batch[column]).offsets[:-1] // size)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*cuts.tolist(), len(batch)])
        )


def slice_by_rows(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most `rows` rows."""
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer `key` into ones of about `rows` rows that split no group."""
    waiting: list[pa.RecordBatch] = []
    for batch in slice_by_rows(batches, rows):
        joined = pa.concat_batches([*waiting, batch])
        last_group = int(np.flatnonzero(run_start_mask(joined[key].to_numpy()))[-1])
        waiting = [joined[last_group:]]
        if last_group:
            yield joined[:last_group]
    yield from waiting


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain lists of columns, which are cast to `schema`."""
    struct = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(struct)

    def typed(column: Sequence, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            if len(columns[0]):
                yield pa.record_batch(list(map(typed, columns, fields)), schema=fields)

    return df.mapInArrow(run, struct)


def map_texts(
    df: DataFrame,
    text: Column,
    compute: Callable[[TextBuffer], Sequence],
    schema: str,
    carry: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The `carry` columns of every row, then the columns of `schema`, which `compute` makes from slices of texts."""
    added = DataType.fromDDL(schema)
    narrow = df.select(
        *as_columns([name for name in carry if name.lower() not in added.names]),
        text.alias("__text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_bytes(batches, "__text", slice_bytes):
            yield [*batch.columns[:-1], *compute(TextBuffer.of(batch["__text"]))]

    return map_batches(
        narrow, run, StructType([*narrow.schema.fields[:-1], *added.fields])
    )

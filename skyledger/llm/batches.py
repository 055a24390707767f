"""Handling Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """A column's Python values one at a time, so that a batch of texts is never held twice."""
    return (value.as_py() for value in column)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by an integer key into tables that split no key.

    A table ends with the first key that takes it to `rows` rows.
    """
    held = None
    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        held = arrived if held is None else pa.concat_tables([held, arrived])
        while held.num_rows > rows and held[key][rows - 1] != held[key][-1]:
            keys = held[key].to_numpy()
            end = np.searchsorted(keys, keys[rows - 1], side="right")
            yield held.slice(0, end)
            held = held.slice(end)
    if held is not None and held.num_rows:
        yield held


def find_run_starts(items: np.ndarray) -> np.ndarray:
    """Where each run of equal items begins."""
    begins = np.ones(len(items), bool)
    np.not_equal(items[1:], items[:-1], out=begins[1:])
    return np.flatnonzero(begins)

"""Intermediate tables in the cluster's shared folder, and Arrow batch helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

from transitlake.session import settled as settled


_held: dict[tuple, object] = {}


def held(key: tuple, make: Callable[[], object]) -> object:
    """An object that a worker keeps between tasks; making another one lets it go."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Let go of what the worker kept for earlier tasks; work that keeps nothing starts with it."""
    _held.clear()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold a few copies of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def by_slices(function: Callable[[pa.Array], pa.Array], rows: int = 512) -> Callable[[pa.Array], pa.Array]:
    """Apply an array function to short slices, so that temporary lists stay small."""
    def apply(values: pa.Array) -> pa.Array:
        parts = [function(values.slice(at, rows)) for at in range(0, max(len(values), 1), rows)]
        return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)
    return apply

"""Texts of Arrow batches in small parts: a task then never holds a whole batch as Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_parts(batches: Iterator[pa.Array], rows: int) -> Iterator[list[str | bytes | None]]:
    """The values of all batches in order, up to `rows` at a time.

    Spark keeps Python workers for later tasks, and Arrow keeps freed memory for later batches. So
    after each batch, what Arrow no longer uses goes back to the system.
    """
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows).to_pylist()
        del batch
        pa.default_memory_pool().release_unused()

"""Small helpers for functions that Spark runs over Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def texts(batch: pa.RecordBatch, name: str = "text") -> Iterator[str]:
    """The strings of a column one at a time, null as the empty string."""
    for value in batch.column(name):
        yield value.as_py() or ""


def pieces(batch: pa.RecordBatch, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces with about ``max_bytes`` of text; a longer text is not divided."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    for start, end in pairwise([0, *ends.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def to_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Row tuples as record batches of at most ``size`` rows and about ``max_bytes`` of binary data."""
    held: list[tuple] = []
    held_bytes = 0
    for row in rows:
        held.append(row)
        held_bytes += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(held) >= size or held_bytes >= max_bytes:
            yield _batch(held, schema)
            held, held_bytes = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def shuffle_partitions(spark) -> int:
    """How many tasks a shuffle of this session has; for steps whose work is not seen in bytes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_SQL_TYPES = {
    pa.bool_(): "boolean",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.int32()): "array<int>",
    pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.string()): "array<string>",
    pa.list_(pa.float64()): "array<double>",
    pa.list_(pa.list_(pa.float64())): "array<array<double>>",
}


def ddl(schema: pa.Schema) -> str:
    """An Arrow schema as Spark states it."""
    return ", ".join(f"{field.name} {_SQL_TYPES[field.type]}" for field in schema)

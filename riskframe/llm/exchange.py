"""Packed arrays as Spark rows, so that many small values can be shuffled by a bucket number.

A row holds one bucket's values as byte planes: all lowest bytes first, then all second bytes and
so on.  Values that are alike then compress well in the shuffle files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for an exchange of all words of ``text``: one for about 16 MB of it by default."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 8 + int(total) // bucket_bytes


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def unpack_all(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    parts = [unpack(x, dtype) for x in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Every bucket number that occurs, with its values of each column in their given order."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    columns = [c[order] for c in columns]
    for start, end in zip(starts, [*starts[1:], len(buckets)]):
        yield int(buckets[start]), [c[start:end] for c in columns]


def small(rows: DataFrame) -> DataFrame:
    """Mark a written table of a few numbers a row for broadcast, if it really has few rows."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


@contextmanager
def short_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside send Python at most ``rows`` rows at once, which bounds memory where rows hold whole texts."""
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)

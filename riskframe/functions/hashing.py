"""Repeatable uniform draws from a hash of (seed, purpose, key).

``u = int(first 8 hex digits of md5('<seed>:<purpose>:<key>'), 16) / 2**32``.  The value
depends only on the row's key, never on partitioning or row order, so splits, masks and
resamples are the same on any cluster and can be recomputed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_SCALE = 4294967296.0


def uniform(purpose: str | Column, key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform value in [0, 1) for ``key`` (a column name or expression)."""
    key_col = F.col(key) if isinstance(key, str) else key
    purpose_col = F.lit(purpose) if isinstance(purpose, str) else purpose
    text = F.concat(F.lit(f"{seed}:"), purpose_col, F.lit(":"), key_col.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(_SCALE)


def uniform_sql(purpose_sql: str, key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same draw as a DuckDB expression; ``purpose_sql`` is a SQL string expression."""
    return (f"(('0x' || substr(md5('{seed}:' || {purpose_sql} || ':' || CAST({key_sql} AS VARCHAR)), 1, 8))"
            f"::BIGINT / 4294967296.0)")

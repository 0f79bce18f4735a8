"""Small plan-shaping helpers used where an expression is expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer evaluates exactly once per row.

    The columns are produced by a one-element ``inline`` generator. Filters on them cannot
    be pushed below it and later projections cannot copy their expressions, so a costly
    parse referenced by several filters and projections still runs once.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(packed)))


#: The optimizer takes data whose size it doesn't know for larger than this.
UNKNOWN_BYTES = 1 << 60


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None when unavailable."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return size if size < UNKNOWN_BYTES else None

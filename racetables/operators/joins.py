"""Join helpers for keys that are few or hot.

Race data links on the event date, and one mass-start date can hold a large share of all
result lines; participant keys are skewed too. A salted join spreads the big side of every
key over ``salts`` tasks and copies the small side once per salt, so no task receives a
whole hot key. The salt is a hash of the row, so a recomputed task salts its rows the same
way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .plan import estimated_bytes

DEFAULT_SALTS = 16

# A row that finds many partners costs far more to write than to read, so tasks get few such rows each.
FANNED_BYTES_PER_TASK = 1 << 20

# Keys with more rows than this are spread where the number of salts follows the rows.
ROWS_PER_SALT = 10_000


def parts_to_fan_out(rows: DataFrame) -> int | None:
    """How many tasks should join ``rows``, as read from files, when each finds many partners; None: as usual."""
    parts = math.ceil((estimated_bytes(rows) or 0) / FANNED_BYTES_PER_TASK)
    return parts if parts > rows.sparkSession.sparkContext.defaultParallelism else None


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", salts: int | None = DEFAULT_SALTS,
                null_safe: bool = False, parts: int | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with the big side's keys spread over ``salts`` buckets.

    ``how`` is one of inner, left, left_semi or left_anti (the big side keeps its rows). With
    ``salts=None`` each key gets as many buckets as its rows need, so that the small side is copied for
    hot keys only; the big side is read twice for this and should come from files.
    With ``null_safe``, NULL keys match NULL keys; the join still runs on plain equality of
    a text form of each key and a NULL flag, and the result keeps the big side's keys. ``parts``
    sets the number of tasks that join.
    """
    if null_safe:
        def aux(df: DataFrame) -> list:
            return [c for i, k in enumerate(on) for c in (
                F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_nk{i}"), F.col(k).isNull().alias(f"_nn{i}"))]
        keys = [f"_n{t}{i}" for i in range(len(on)) for t in ("k", "n")]
        left = big.select("*", *aux(big))
        right = small.select(*[c for c in small.columns if c not in on], *aux(small))
        return salted_join(left, right, keys, how, salts, parts=parts).drop(*keys)
    if salts is not None and salts <= 1:
        return big.join(small, on, how)
    columns, buckets = big.columns, F.lit(salts)
    if salts is None:
        # Hot keys are few, at most one for each ROWS_PER_SALT rows.
        hot = big.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SALT).cast("int").alias("_salts")).where("_salts > 1")
        big, small = (side.join(F.broadcast(hot), on, "left") for side in (big, small))
        buckets = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), buckets).cast("int")
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_salts")
    big = big.withColumn("_salt", salt).drop("_salts")
    if parts:
        big, spread = (side.repartition(parts, *on, "_salt") for side in (big, spread))
    joined = big.join(spread, on + ["_salt"], how)
    return joined.drop("_salt")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])

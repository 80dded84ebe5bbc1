"""Scalar column expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def round_score(col: Column | str, decimals: int = 4) -> Column:
    """Round half up to ``decimals`` places (Spark's ``round``), as a double."""
    return F.round(F.col(col) if isinstance(col, str) else col, decimals).cast("double")


def utc_micros(col: Column | str) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def seeded_unit(seed: int, *cols: Column | str, buckets: int = 1_000_000) -> Column:
    """A repeatable value in (0, 1) that depends only on ``seed`` and ``cols``.

    It is a hash of the values, so it does not change with partitioning,
    row order or reruns.  The value is the centre of one of ``buckets``
    equal cells, so it never reaches either end of the interval.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(buckets)).cast("double") + 0.5) / buckets

"""Column-level helpers built from Spark's native functions."""

from tasteprint.functions.scalars import (
    round_score,
    seeded_unit,
    utc_micros,
)

__all__ = ["round_score", "seeded_unit", "utc_micros"]

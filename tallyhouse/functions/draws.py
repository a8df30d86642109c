"""Reproducible pseudo-random draws that do not depend on partitioning.

Each draw hashes (seed, row number, field name), so a row gets the same value
whichever task computes it and however often it is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def unit_draw(seed: int, row: Column, field: str) -> Column:
    """A uniform double in [0, 1) for (seed, row, field)."""
    bits = F.xxhash64(F.lit(int(seed)).cast("bigint"), row.cast("bigint"), F.lit(field))
    return (F.shiftrightunsigned(bits, 11).cast("double") / F.lit(_SCALE))


def index_draw(seed: int, row: Column, field: str, size: Column | int) -> Column:
    """A uniform integer in [0, size) for (seed, row, field)."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return F.floor(unit_draw(seed, row, field) * size_col).cast("bigint")

"""Deterministic hashing for repeatable samples and splits.

Each decision depends only on a seed and a row key, never on partitioning or row order,
and the same md5 arithmetic can be written in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed, key) -> Column:
    """Hex md5 digest of the text ``seed:key`` (numbers in plain decimal)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))


def hash_fraction(seed, key) -> Column:
    """Unsigned value of the first 8 hex digits of :func:`seeded_md5`, divided by 2^32."""
    head = F.substring(seeded_md5(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def md5_unit_vector(text: Column, dim: int = 8) -> Column:
    """Array of ``dim`` doubles: byte j of md5(text) divided by 255."""
    digest = F.md5(text)
    return F.array(*[F.conv(F.substring(digest, 2 * j + 1, 2), 16, 10).cast("double") / 255.0 for j in range(dim)])

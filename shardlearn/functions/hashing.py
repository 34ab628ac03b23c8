"""Seeded hashes. All random sampling in the library uses them, so reruns and task retries are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1234


def seeded_digest(
    salt: Column | str | int, key: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return the hex MD5 of ``<seed>:<salt>:<key>``. Sorting by it gives a reproducible random order."""
    prefix = F.concat(F.lit(f"{seed}:"), F.lit(salt).cast("string"), F.lit(":"))
    return F.md5(F.concat(prefix, F.col(key).cast("string")))


def seeded_hash(salt: str | int, key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 60 bits of ``seeded_digest`` as a non-negative integer."""
    return F.conv(F.substring(seeded_digest(salt, key, seed), 1, 15), 16, 10).cast(
        "bigint"
    )


def seeded_integer(
    salt: str, key: str, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer per key, from ``low`` to ``high`` inclusive."""
    return (low + seeded_hash(salt, key, seed) % (high - low + 1)).cast("int")

"""Named, portable hash functions.

The hash of a fitted model is saved with it by name, so scoring always uses the
one it was trained with.  ``md5_32`` is the first 32 bits of MD5 as an unsigned
number; it is reproducible in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(col: Column) -> Column:
    """First 8 hex digits of the MD5 of the text, as a non-negative long."""
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("long")


HASHES = {
    "md5_32": portable_hash,
    "xxhash64": lambda c: F.xxhash64(c),
}


def hash_by_name(name: str, col: Column) -> Column:
    return HASHES[name](col)


def seeded_order(cols, seed: int) -> Column:
    """A pseudo-random order key that depends only on the given columns and the seed."""
    return F.xxhash64(*cols, F.lit(seed))

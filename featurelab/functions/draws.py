"""Seeded pseudorandom values derived by hashing a row's key.

Unlike `rand(seed)`, they are deterministic across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform draw from [0, 1). Different salts give independent draws."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key), 11) / float(
        2**53
    )


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a draw from [0, 1) to an integer in [`low`, `high`)."""
    return F.floor(draw * (high - low)) + low


def log_uniform(draw: Column, scale: float, shift: float) -> Column:
    """Map a draw from [0, 1) to the right-skewed `e^(draw * scale) + shift`, to 2 decimals."""
    return F.rint((F.exp(draw * scale) + shift) * 100) / 100


def pick_category(draw: Column, categories: Sequence[str]) -> Column:
    """Map a draw from [0, 1) to one of `categories` with equal probability."""
    return F.get(
        F.lit(list(categories)), uniform_int(draw, 0, len(categories)).cast("int")
    )


def percent_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash a key to a bucket 0-99: the first 8 hex digits of the MD5 of `<seed>:<key>`, mod 100.

    MD5 is available in every SQL engine, so bucket assignments can be reproduced outside Spark.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")

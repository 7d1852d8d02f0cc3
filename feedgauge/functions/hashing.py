"""Deterministic hash bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed for the next.
# This long value hashes to 0, so the next argument is hashed with XXH64's standard seed.
_ZERO_SEED_PREIMAGE = -365884300664092260


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return the unsigned XXH64 hash of `key` with seed 0, modulo `num_buckets`.

    The result matches other XXH64 implementations. Integers are hashed at the width of their
    column type, so cast to `int` to match a system with 32-bit ids.
    """
    signed_hash = F.xxhash64(F.lit(_ZERO_SEED_PREIMAGE), key)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")

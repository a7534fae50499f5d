"""Deterministic pseudo-random values derived by hashing row keys.

Unlike ``rand()``, they don't depend on partitioning or row order, so a task retried after
executor loss produces identical rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53


def random_bits(num_bits: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return an integer in ``[0, 2 ** num_bits)``, independent for each salt and key."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), *keys), 64 - num_bits)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a double in ``[0, 1)``, independent for each salt and key."""
    return random_bits(_DOUBLE_BITS, seed, salt, *keys) / float(2**_DOUBLE_BITS)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return an integer in ``[0, size)``, independent for each salt and key."""
    return random_bits(63, seed, salt, *keys) % size


def deterministic_id(namespace: str, *keys: Column | str) -> Column:
    """Hash the keys into a 36-character UUID-formatted ID that is stable across runs."""
    digest = sha2(concat_ws("/", lit(namespace), *keys), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )

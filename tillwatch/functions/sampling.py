"""Hash-based sampling that depends only on the row key, so it is stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def deterministic_uniform(key: Column | str, salt: str) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1). Different salts give independent values."""
    top_bits = shiftrightunsigned(xxhash64(lit(SEED), lit(salt), key), 11)
    return top_bits / float(2**53)

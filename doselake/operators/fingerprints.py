"""Order-independent fingerprints for comparing large groups of rows without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, sha2, substring, xxhash64

WORDS = 2
DIGEST_CHARACTERS = 64


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], content: Column, **aggregates: Column
) -> DataFrame:
    """Compute ``n_rows``, a ``fingerprint`` of ``content`` and any extra aggregates per key.

    Groups with the same multiset of strings have the same fingerprint. It sums two 64-bit hashes
    derived from each string's SHA-256, so it is order-independent and can be partially aggregated
    before the shuffle. Two different groups collide with a probability of about 1 in 2**128.
    """
    width = DIGEST_CHARACTERS // WORDS
    hashes = (
        xxhash64(substring("_digest", 1 + i * width, width)) for i in range(WORDS)
    )
    sums = (F.sum(hash_col.cast("decimal(28,0)")).cast("string") for hash_col in hashes)
    return (
        df.withColumn("_digest", sha2(content, 256))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            concat_ws("/", *sums).alias("fingerprint"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )

"""Sharding by jump consistent hashing, implemented with built-in Spark functions.

A key's shard depends only on the key and the number of shards, so there is no hash ring to store.
When shards are added, only the keys assigned to the new shards move (Lamping and Veach,
"A fast, minimal memory, consistent hash algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from doselake.operators.ordered import (
    RANGES_PER_TASK,
    RunningAggregate,
    with_running_aggregates,
)
from doselake.session import get_shuffle_partitions

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG). Spark raises on integer
# overflow, so the state is split into 32-bit halves and the multiplier into two parts, such that
# each partial product fits in a signed long.
MULTIPLIER = 2862933555777941757
MULTIPLIER_HIGH = (MULTIPLIER + 2**31) >> 32
MULTIPLIER_LOW = MULTIPLIER - (MULTIPLIER_HIGH << 32)
LOW_32_BITS_MASK = 2**32 - 1

# A key jumps about ln(n_shards) times; the probability of reaching this limit is below 1e-50.
MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit ``key``, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def advance_state(high: Column, low: Column, shard: Column) -> Column:
        """Advance the LCG by one step and return its state together with ``shard``."""
        low_product = low * MULTIPLIER_LOW + 1
        high_sum = (
            shiftright(low_product, 32) + low * MULTIPLIER_HIGH + high * MULTIPLIER_LOW
        )
        high = high_sum.bitwiseAND(LOW_32_BITS_MASK)
        low = low_product.bitwiseAND(LOW_32_BITS_MASK)
        return struct(high.alias("high"), low.alias("low"), shard.alias("shard"))

    def next_shard(state: Column) -> Column:
        return floor(
            (state["shard"] + 1) * (float(2**31) / (shiftright(state["high"], 1) + 1))
        )

    def jump(state: Column, _: Column) -> Column:
        return when(
            next_shard(state) < n_shards,
            advance_state(state["high"], state["low"], next_shard(state)),
        ).otherwise(state)

    initial_state = advance_state(
        shiftrightunsigned(key, 32),
        key.bitwiseAND(LOW_32_BITS_MASK),
        lit(0).cast("long"),
    )
    iterations = array_repeat(lit(0), min(n_shards - 1, MAX_JUMPS))
    return aggregate(iterations, initial_state, jump)["shard"].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string. Null is a valid key."""
    return jump_hash(_hash_key(col(key) if isinstance(key, str) else key), n_shards)


def _hash_key(key: Column) -> Column:
    return xxhash64(key.cast("string"))


def assign_shards(df: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Slots are ordered by key hash, so each shard is a deterministic permutation of its rows. They
    are computed without moving a whole shard into one task. Rows with equal or null keys share a
    shard and get adjacent slots in arbitrary order. All columns are preserved, except that existing
    ``shard`` and ``slot`` columns are overwritten. Empty input returns no rows.
    """
    packed = df.select(
        shard_for_key(key_col, n_shards).alias("shard"),
        _hash_key(col(key_col)).alias("hash"),
        col(key_col).alias("key"),
        struct("*").alias("row"),
    )
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = shiftright("hash", 63 - (n_ranges // n_shards).bit_length())
    ranked = with_running_aggregates(
        packed, ["shard"], ["hash", "key"], bucket, rank=RunningAggregate(F.sum, lit(1))
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("rank") - 1)
    return ranked.select(row.alias("row")).select("row.*")


def find_rows_to_move(
    df: DataFrame, key_col: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key_col, n_shards),
        "new_shard": shard_for_key(key_col, new_n_shards),
    }
    return df.withColumns(shard_cols).where("shard <> new_shard")


def write_shards(df: DataFrame, key_col: str, n_shards: int, out_dir: str) -> None:
    """Write ``df`` as Parquet, partitioned by ``shard``. Large shards span multiple files."""
    sharded = df.withColumn("shard", shard_for_key(key_col, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(out_dir)

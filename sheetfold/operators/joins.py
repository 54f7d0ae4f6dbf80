"""Skew-tolerant joins for data where one sheet, id or name may account for many of the rows.

None of them forces a broadcast. Spark broadcasts small lookup tables automatically, in which case
key skew does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_LOOKUP_SALT = "_lookup_salt"
# Number of hash buckets per shuffle partition used to count keys.
_BUCKETS_PER_PARTITION = 16
# Rows per salt, as a multiple of the mean bucket size.
_MEAN_BUCKETS_PER_SALT = 2
# Maximum lookup rows per task in a hash join, since the hash table cannot spill to disk.
HASHED_ROWS = 500_000


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct ``rows``, whose keys may be heavily skewed, to a table with one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if the join does not
    share its partitioning with an upstream or downstream aggregation. Prepending a hash to the join
    keys gives the join its own partitioning. It also speeds up sorting keys with a common prefix.
    """
    key_hash = F.hash(*keys)
    joined_df = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined_df.drop(_KEY_HASH)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_lookup` with salting, for unvalidated rows that may have many duplicates.

    AQE detects skew by compressed size, and duplicates compress to almost nothing. Keys are
    therefore counted in a subquery of the same lazy plan. Each hot key's rows are spread across
    several salts and its lookup row is replicated per salt, which grows the lookup table by at most
    about 50%. If ``rows`` is the output of another join, pass its source scan as ``counted_on``.
    """
    n_salts = _estimate_salt_counts(rows if counted_on is None else counted_on, keys)(
        *keys
    )
    salted_lookup_df = lookup_df.withColumn(_SALT, _explode_salts(n_salts))
    return join_lookup(
        _with_salt(rows, n_salts), salted_lookup_df, [*keys, _SALT], how
    ).drop(_SALT)


def join_on_computed_key(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    lookup_key: str,
    n_lookup_rows: int,
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`join_salted`, on a ``key`` expression that is cheap to compute from ``rows``.

    The key and its hash compress poorly, so they are recomputed instead of shuffled. If
    ``n_lookup_rows`` is too large for one task but a single partition of the lookup table fits, a
    shuffle hash join is used so that the rows are neither sorted nor spilled.
    """
    get_salt_count = _estimate_salt_counts(
        rows if counted_on is None else counted_on, [key]
    )
    salted_lookup_df = lookup_df.withColumn(
        _LOOKUP_SALT, _explode_salts(get_salt_count(lookup_key))
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if HASHED_ROWS < n_lookup_rows <= HASHED_ROWS * n_partitions:
        salted_lookup_df = salted_lookup_df.hint("shuffle_hash")
    join_conditions = [
        F.hash(key, _SALT) == F.hash(lookup_key, _LOOKUP_SALT),
        key == col(lookup_key),
        col(_SALT) == col(_LOOKUP_SALT),
    ]
    joined_df = _with_salt(rows, get_salt_count(key)).join(
        salted_lookup_df, join_conditions, how
    )
    return joined_df.drop(lookup_key, _SALT, _LOOKUP_SALT)


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    # Unlike a random salt, this is deterministic across task retries. Exact duplicates keep roughly
    # the distribution they had across the input partitions.
    id_columns = [name for name in ("sheet_id", "id") if name in rows.columns]
    salt = pmod(F.hash(spark_partition_id(), *id_columns), n_salts)
    return rows.withColumn(_SALT, zeroifnull(salt))


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))


def _estimate_salt_counts(
    rows: DataFrame, keys: Sequence[Column | str]
) -> Callable[..., Column]:
    """Return a function mapping a key to its salt count, based on its hash bucket's share of rows.

    The histogram has one entry per bucket, regardless of key cardinality or the number of hot keys.
    Its counts are exact, so both sides of the join get the same salt count.
    """
    spark = rows.sparkSession
    n_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    def get_bucket(*key: Column | str) -> Column:
        return pmod(xxhash64(*key), n_buckets).cast("int")

    # Add one row per bucket so that empty buckets still appear in the array.
    all_buckets_df = spark.range(n_buckets, numPartitions=1)
    buckets_df = rows.select(get_bucket(*keys).alias("bucket")).union(all_buckets_df)
    counts_sql = "sort_array(collect_list(struct(bucket, count))).count"
    salts_sql = f"transform({counts_sql}, n -> int(ceil(n / (avg(count) * {_MEAN_BUCKETS_PER_SALT}))))"
    salts_per_bucket = (
        buckets_df.groupBy("bucket").count().selectExpr(salts_sql).scalar()
    )
    return lambda *key: get(salts_per_bucket, get_bucket(*key))

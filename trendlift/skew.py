"""Join utilities for skewed data.

Adaptive query execution (AQE) splits join partitions with large inputs. It cannot detect skew
caused by join fan-out, such as a placeholder image joined to all of its labels, and it does not
run in streaming queries. Potential hot keys are therefore salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[object, int]

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold; sets the sample fraction.
_TARGET_SAMPLE_HITS = 200

# Minimum number of sampled rows, across both join sides, for a key to be counted exactly.
_MIN_CANDIDATE_HITS = 3


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(frame: DataFrame, rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses every core and caps each near ``rows_per_task`` rows."""
    return max(
        frame.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / rows_per_task),
    )


@lru_cache(maxsize=16)
def hot_keys(frame: DataFrame, key: str, rows_per_task: int | None = None) -> HotKeys:
    """Estimate which values of ``key`` are too frequent for one task, reading only that column.

    By default, the target rows per task is derived from the DataFrame's size. The number of hot
    keys is capped at the maximum salt bucket count, so every other key has less than one bucket's
    share of the rows. The estimate only affects partitioning, never query results.
    """
    min_rows = rows_per_task or MIN_HOT_ROWS
    max_buckets = _get_max_salt_buckets(frame)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / min_rows)
    key_counts = (
        frame.select(key)
        .dropna()
        .sample(fraction=fraction, seed=0)
        .rollup(key)
        .agg(
            (F.count("*") / fraction).alias("_rows"),
            (F.grouping(key) == 1).alias("_total"),
        )
        .filter(F.col("_total") | (F.col("_rows") > min_rows))
        .orderBy(F.desc("_total"), F.desc("_rows"), key)
        .take(1 + max_buckets)
    )
    load = rows_per_task or max(
        min_rows / 4, key_counts[0]["_rows"] / max_buckets if key_counts else 0
    )
    return _allocate_salt_buckets(
        {row[key]: row["_rows"] for row in key_counts[1:]}, load, max_buckets
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[HotKeys, HotKeys]:
    """Find the keys of a many-to-many join that produce too many output rows for one task.

    Each key is assigned to the side with more rows for it, which is the side to salt. Sampling
    detects the larger side of a hot key but may miss the smaller one entirely, so it only selects
    candidates, which are then counted exactly on both sides.
    """
    max_buckets = _get_max_salt_buckets(left)
    all_keys = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    all_keys = all_keys.dropna()
    candidates = (
        all_keys.sample(fraction=min(1.0, _TARGET_SAMPLE_HITS / MIN_HOT_ROWS), seed=0)
        .groupBy(F.col(key).alias("_suspect"))
        .count()
        .filter(F.col("count") >= _MIN_CANDIDATE_HITS)
        .orderBy(F.desc("count"), "_suspect")
        .limit(8 * max_buckets)
    )
    key_counts = (
        all_keys.join(F.broadcast(candidates), F.col(key) == F.col("_suspect"), "left")
        .groupBy("_suspect")
        .agg(F.count_if("_left"), F.count_if(~F.col("_left")))
        .collect()
    )
    load = max(
        MIN_HOT_ROWS / 4,
        sum(n_left + n_right for _, n_left, n_right in key_counts) / max_buckets,
    )
    left_skewed, right_skewed = {}, {}
    for candidate, n_left, n_right in key_counts:
        output_rows = max(n_left, 1) * max(n_right, 1)
        if candidate is not None and output_rows > MIN_HOT_ROWS:
            (left_skewed if n_left >= n_right else right_skewed)[
                candidate
            ] = output_rows
    return _allocate_salt_buckets(
        left_skewed, load, max_buckets
    ), _allocate_salt_buckets(right_skewed, load, max_buckets)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting hot keys to distribute them across tasks.

    Hot keys are values of the first join column. Only their matching rows on the other side are
    replicated; without hot keys this is a regular join. In a left join, every key in ``hot_right``
    must exist on the right side, which holds for keys returned by `find_hot_join_keys`.

    ``per_key`` is an optional table with one row per key. It is joined to the left side first
    using the same salts, which avoids an extra shuffle of either large side.
    """
    if how not in (
        ("inner", "left") if hot_right else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"replicated rows would show in the result of this {how} join")
    key, *other_keys = [on] if isinstance(on, str) else on
    if hot_right and how == "left":
        # A left join would keep unmatched replicated rows, so use an inner join for these keys.
        is_hot = F.coalesce(F.col(key).isin(list(hot_right)), F.lit(False))
        join = partial(salted_join, on=on, hot_left=hot_left, per_key=per_key)
        hot_joined = join(
            left.filter(is_hot), right.filter(is_hot), hot_right=hot_right
        )
        return join(left.filter(~is_hot), right.filter(~is_hot), how="left").union(
            hot_joined
        )
    salts = {}
    if hot_left:
        left, right = _salt_join_inputs(left, right, key, hot_left, "_left_salt")
        salts["_left_salt"] = hot_left
    if hot_right:
        right, left = _salt_join_inputs(right, left, key, hot_right, "_right_salt")
        salts["_right_salt"] = hot_right
    join_keys = [key, *other_keys, *salts]
    if per_key is not None:
        for salt_col, buckets_by_key in salts.items():
            per_key = _replicate_hot_rows(per_key, key, buckets_by_key, salt_col)
        left = left.join(per_key, join_keys)
    return left.join(right, join_keys, how).drop(*salts)


def join_distinct(
    left: DataFrame, right: DataFrame, key: str, hot_left: HotKeys
) -> DataFrame:
    """Return ``left.join(right.distinct(), key)`` for a right side with few distinct rows per key.

    Deduplicating with ``collect_set`` reuses the join's shuffle, whereas ``distinct`` would add
    one. Partial aggregation still drops duplicates before the shuffle, so the right side cannot
    be skewed.
    """
    values = F.struct(*(name for name in right.columns if name != key))
    join_keys = [key, "_left_salt"] if hot_left else [key]
    if hot_left:
        left, right = _salt_join_inputs(left, right, key, hot_left, "_left_salt")
    values_by_key = right.groupBy(join_keys).agg(F.collect_set(values).alias("_values"))
    return (
        left.join(values_by_key, join_keys)
        .select("*", F.inline("_values"))
        .drop("_values", "_left_salt")
    )


def spread_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on a composite key, detecting and salting the hot keys in ``rows``."""
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in on))
    rows, table = (side.withColumn("_combination", key_hash) for side in (rows, table))
    buckets_by_key = hot_keys(rows, "_combination")
    return salted_join(
        rows, table, ["_combination", *on], how, hot_left=buckets_by_key
    ).drop("_combination")


def cross_join_options(
    frame: DataFrame, options: DataFrame, shard_by: str, broadcast_rows: int = 10_000
) -> DataFrame:
    """Cross join ``frame`` with ``options``, a small table such as themes or categories.

    ``options`` is counted first and broadcast if it has at most ``broadcast_rows`` rows. Otherwise
    ``frame`` is sharded on the ``shard_by`` column and ``options`` is replicated to every shard.
    """
    can_broadcast = options.count() <= broadcast_rows
    num_shards = 1 if can_broadcast else get_shuffle_partitions(frame)
    replicated = options.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    sharded = frame.withColumn("_shard", F.pmod(F.hash(shard_by), F.lit(num_shards)))
    return sharded.join(
        F.broadcast(replicated) if can_broadcast else replicated, "_shard"
    ).drop("_shard")


def _get_max_salt_buckets(frame: DataFrame) -> int:
    """Return the salt bucket limit, set above the partition count because hashing is uneven."""
    return 4 * get_shuffle_partitions(frame)


def _allocate_salt_buckets(
    sizes: Mapping[object, float], load: float, max_buckets: int
) -> HotKeys:
    largest_first = sorted(sizes.items(), key=lambda item: (-item[1], item[0]))
    return MappingProxyType(
        {
            key: min(max_buckets, math.ceil(rows / load))
            for key, rows in largest_first
            if rows > load
        }
    )


def _salt_join_inputs(
    skewed_side: DataFrame,
    other_side: DataFrame,
    key: str,
    buckets_by_key: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    is_hot = F.col(key).isin(list(buckets_by_key))
    num_buckets = _salt_bucket_count(F.col(key), buckets_by_key)
    # Hashing the columns distributes distinct rows, and the partition ID distributes duplicates.
    # Unlike a random salt, both are deterministic across task retries.
    hashable_cols = (
        f"`{column}`" for column, dtype in skewed_side.dtypes if "map<" not in dtype
    )
    row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
    salt = F.when(is_hot, F.pmod(row_hash, num_buckets).cast("int")).otherwise(0)
    return skewed_side.withColumn(salt_col, salt), _replicate_hot_rows(
        other_side, key, buckets_by_key, salt_col
    )


def _replicate_hot_rows(
    rows: DataFrame, key: str, buckets_by_key: HotKeys, salt_col: str
) -> DataFrame:
    max_salt = F.when(
        F.col(key).isin(list(buckets_by_key)),
        _salt_bucket_count(F.col(key), buckets_by_key) - 1,
    ).otherwise(0)
    return rows.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))


def _salt_bucket_count(key: Column, buckets_by_key: HotKeys) -> Column:
    position = F.array_position(F.lit(list(buckets_by_key)), key).cast("int")
    return F.get(F.lit(list(buckets_by_key.values())), position - 1)

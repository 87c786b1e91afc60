"""Join helpers for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.rows import union_all

# Row count limit for broadcasting DataFrames with one or two numeric columns (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000
# The largest table size and per-key row count that a single task handles comfortably.
ONE_TASK_BYTES = 256 * 1024**2
ONE_TASK_ROWS = 10_000_000
# Expected number of sampled rows for a key with ONE_TASK_ROWS rows during hot key detection.
SAMPLED_ROWS = 100

_hot_keys_cache: dict[tuple[int, int], list[int]] = {}


def force_shuffle_key(key: str) -> Column:
    """Wrap a key in a no-op expression that hides its partitioning from the planner, forcing a new shuffle."""
    return F.greatest(key, key)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, allowing Spark to split skewed partitions.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed join partitions, but only if both sides come directly from a shuffle, which a table just grouped
    by the join key would skip. Forcing an extra shuffle of that smaller side enables the optimization.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    return rows.join(
        lookup_df.withColumns({name: force_shuffle_key(name) for name in join_keys}),
        join_keys,
        how,
    )


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the values of an integer key that have too many rows for one task.

    Hot keys affect only the query plan, so estimating them from a sample is sufficient. For the same
    reason, results are cached by the plan's semantic hash and the estimated table size.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= ONE_TASK_BYTES:
        return []
    keys = df.select(key).dropna()
    cache_key = keys.semanticHash(), size_bytes
    if cache_key not in _hot_keys_cache:
        counts = keys.sample(SAMPLED_ROWS / ONE_TASK_ROWS, seed=0).groupBy(key).count()
        _hot_keys_cache[cache_key] = [
            row[0] for row in counts.filter(F.col("count") > SAMPLED_ROWS).collect()
        ]
    return _hot_keys_cache[cache_key]


def skew_aware_left_join(
    rows: DataFrame, right_df: DataFrame, key: str, hot_keys: Sequence[int]
) -> DataFrame:
    """Left join while keeping tasks balanced, even if ``right_df`` is heavily skewed on ``hot_keys``.

    AQE splits skewed partitions on either side of an inner join, but only on the left side of a left
    join. Hot keys therefore go through an inner join, and an anti join preserves any of their rows
    that have no match.
    """
    if not hot_keys:
        return rows.join(right_df, key, "left")
    is_hot = F.col(key).isin(*hot_keys)
    non_skewed = rows.filter(F.isnull(key) | ~is_hot).join(
        right_df.filter(~is_hot), key, "left"
    )
    unmatched = lookup_join(
        rows.filter(is_hot),
        right_df.filter(is_hot).select(key).distinct(),
        key,
        "left_anti",
    )
    return union_all(
        [non_skewed, rows.filter(is_hot).join(right_df.filter(is_hot), key), unmatched]
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def semi_join(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key exists in ``parents``, unchanged and without fan-out."""
    return lookup_join(
        children, parents.select(key).distinct(), key, "left_semi"
    ).select(children["*"])


def prefilter_by_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large history table before joining it to a small batch on an integer key. No match is lost.

    The batch's key range is pushed down to the scan to skip files with older ids. The keys are also
    broadcast, so that only matching rows are shuffled. If there are too many keys to broadcast, the
    range is split into about a million buckets and the non-empty bucket ids are broadcast instead.
    """
    key_count, min_key, max_key = batch.agg(
        F.count(key), F.min(key), F.max(key)
    ).first()
    in_range = history.filter(F.col(key).between(min_key, max_key))
    shift_bits = (
        0
        if key_count <= MAX_BROADCAST_ROWS
        else ((max_key - min_key) // MAX_BROADCAST_ROWS).bit_length()
    )
    bucket = F.shiftright(key, shift_bits)
    batch_buckets = batch.select(bucket.alias("wanted"))
    return in_range.join(
        F.broadcast(batch_buckets.distinct() if shift_bits else batch_buckets),
        bucket == batch_buckets["wanted"],
        "semi",
    )

"""Skew-resistant deduplication, joins and running aggregates by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aislewright.frames import add, estimate_size_bytes, aggregate_by, listed, sql
from aislewright.operators.url_screen import split_by_bloom_filter, bloom_prefilter
from aislewright.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_with_stats,
)

# Maximum measured size of a DataFrame that is broadcast to avoid shuffling a much larger one.
MAX_BROADCAST_BYTES = 64 * 2**20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` computed over all rows of the key.

    Unlike a ranking window, this partially aggregates each task's rows to one per key before the shuffle.
    """
    return _one_per_key("min_by", df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``first_per_key``."""
    return _one_per_key("max_by", df, keys, order_by, aggregates)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, without concentrating a hot key in one task.

    If either side is within Spark's broadcast threshold, this is a plain join. Otherwise, ``df`` is salted by the
    ``spread_by`` expression, and each lookup row is replicated only to the salts that occur for its key. Salting reads
    ``df`` twice, so set ``costly`` to materialize it first if it is expensive to recompute.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    if is_broadcastable(df):
        return df.join(
            lookup_df if how == "inner" else prefilter_by_keys(lookup_df, df, keys),
            list(keys),
            how,
        )
    salt_expr = f"pmod(xxhash64({spread_by}), {4 * df.sparkSession._jconf.defaultNumShufflePartitions()})"
    salted_df = add(materialize(df) if costly else df, _salt=salt_expr)
    replicated_df = (
        salted_df.selectExpr(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_avoiding_shuffle(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a left ``lookup``, broadcasting ``lookup_df`` up to ``MAX_BROADCAST_BYTES`` to avoid shuffling ``df``."""
    lookup_df, stats = materialize_with_stats(lookup_df)
    if stats.bytes > MAX_BROADCAST_BYTES:
        return lookup(df, lookup_df, keys, spread_by)
    return df.join(lookup_df.hint("broadcast"), list(keys), "left")


def prefilter_by_keys(
    right_df: DataFrame, left_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``right_df`` to approximately the join keys in ``left_df``, ahead of a left or anti join.

    Spark cannot broadcast the left side of these joins, so even a tiny batch would shuffle all of ``right_df``.
    Small key sets are broadcast directly, and larger ones as a Bloom filter.
    """
    if is_broadcastable(right_df):
        return right_df
    if is_broadcastable(keys_df := left_df.selectExpr(*keys)):
        return right_df.join(keys_df, list(keys), "left_semi")
    keys_df, count = materialize_with_metric(keys_df, "count(*)")
    return bloom_prefilter(right_df, keys_df, _key_hash_expr(right_df, keys), count)


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Anti join ``df`` against ``excluded_df``, a materialized DataFrame of ``count`` keys.

    If the keys are too large to broadcast, only rows that match their Bloom filter are shuffled for the join.
    """
    if is_broadcastable(excluded_df := excluded_df.selectExpr(*keys)):
        return df.join(excluded_df, list(keys), "left_anti")
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, excluded_df, _key_hash_expr(df, keys), count
    )
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    joined_df = candidates_df.join(
        add(excluded_df, _unwanted="true"), list(keys), "left"
    )
    return (
        joined_df.filter("_unwanted IS NULL")
        .drop("_unwanted")
        .unionByName(unmatched_df)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` over the preceding rows of each key; the first row gets 0 and null.

    Summing 1 gives a row index, and the maximum of a struct that starts with ``order_by`` gives the previous row.
    ``order_by`` must be unique within a key, and ``keys`` may be empty.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned, the window runs
    within each partition, and totals are carried forward for keys that span partition boundaries.
    """
    sums, maxima = sums or {}, maxima or {}
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    partitioned_df, num_partitions = materialize_with_metric(
        add(df.repartitionByRange(*keys, *order_by), _slice="spark_partition_id()"),
        "coalesce(max(_slice), 0) + 1",
    )
    partition_by = listed([*keys, "_slice"])
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {listed(order_by)} {window_frame})"
    )
    local_df = add(
        partitioned_df.repartitionById(num_partitions, "_slice"),
        **{name: f"coalesce(sum({expr}) {window}, 0)" for name, expr in sums.items()},
        **{name: f"max({expr}) {window}" for name, expr in maxima.items()},
    )
    if num_partitions == 1:
        return local_df.drop("_slice")

    totals_df = aggregate_by(
        partitioned_df,
        [*keys, "_slice"],
        **{name: f"sum({expr})" for name, expr in sums.items()},
        **{name: f"max({expr})" for name, expr in maxima.items()},
    )
    carry_exprs = [
        f"{'sum' if name in sums else 'max'}({name}) OVER slices AS {name}"
        for name in (*sums, *maxima)
    ]
    combined_exprs = [
        f"own.{name} + coalesce(carry.{name}, 0) AS {name}" for name in sums
    ]
    combined_exprs += [
        f"greatest(own.{name}, carry.{name}) AS {name}" for name in maxima
    ]
    # Only a partition's first key can start in an earlier partition, so each has at most one carry row.
    return sql(
        f"""
        WITH running AS (
            SELECT {partition_by}, {listed(carry_exprs)}, count(*) OVER slices AS earlier_slices
            FROM @totals
            WINDOW slices AS ({f"PARTITION BY {listed(keys)}" if keys else ""} ORDER BY _slice {window_frame}))
        SELECT /*+ BROADCAST(carry) */ {listed(f"own.{column}" for column in df.columns)}, {listed(combined_exprs)}
        FROM @local own
        LEFT JOIN (SELECT * FROM running WHERE earlier_slices > 0) carry
            ON {" AND ".join(f"own.{key} <=> carry.{key}" for key in (*keys, "_slice"))}
        """,
        totals=totals_df,
        local=local_df,
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _key_hash_expr(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash of ``keys`` cast to their types in ``reference_df``, as Spark hashes INT and BIGINT differently."""
    dtypes = dict(reference_df.dtypes)
    return f"xxhash64({listed(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def _one_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    columns = df.columns
    value_columns = listed(column for column in columns if column not in keys)
    deduped_df = aggregate_by(
        df,
        keys,
        _row=f"{agg_func}(struct({value_columns}), struct({listed(order_by)}))",
        **aggregates,
    )
    return deduped_df.selectExpr(
        *(column if column in keys else f"_row.{column}" for column in columns),
        *aggregates,
    )

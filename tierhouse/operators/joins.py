"""Skew-tolerant equi-joins.

Nothing here forces a broadcast. Spark broadcasts the lookup table when its size is below
`spark.sql.autoBroadcastJoinThreshold`; beyond that both sides are shuffled and adaptive query execution (AQE)
splits skewed partitions. These functions structure the join so that the split is always possible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierhouse.operators.partitions import repartition_for_fanout
from tierhouse.sources.scratch import materialize

# A lookup key with more rows than this is too large for a single task.
HOT_KEY_ROW_THRESHOLD = 100_000
# Expected number of sampled rows for a key at that threshold, which estimates its size to within about 10%.
_PROBED_ROWS = 100
# A key with more matches than this makes a task's output far larger than its input.
HIGH_FANOUT_THRESHOLD = 100
# High-fanout keys are joined in tiles. These are the target rows per tile side and target output rows per task.
TILE_SIDE, TASK_ROWS = 1024, 1 << 24
# Bytes of the broadcast threshold budgeted per hot key, and rows sampled to detect each hot key.
_BYTES_PER_FREQUENT_KEY = 64
_DRAWS_PER_FREQUENT_KEY = 20
# A hash table cannot spill, so a shuffle hash join is used only up to this estimated build size per partition.
_HASH_BUILD_BYTES = 16 << 20
_FILE_BYTES = 128 << 20


class JoinKeySample:
    """The input rows before any join, with a lazily computed sample of their join `keys`."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], *, shared: bool = False):
        self.rows = rows
        self._keys = keys
        self._shared = shared

    @classmethod
    def for_joins(
        cls, rows: DataFrame, tables_by_key: Mapping[str, DataFrame]
    ) -> JoinKeySample:
        """Create one sample for consecutive joins. `tables_by_key` maps each join key to its lookup table."""
        return cls(
            rows,
            list(tables_by_key),
            shared=sum(not fits_broadcast(table) for table in tables_by_key.values())
            > 1,
        )

    @cached_property
    def sample(self) -> DataFrame:
        """The key sample, sized by the broadcast threshold rather than the row count. Materialized only if shared."""
        sample_size = _max_hot_keys(self.rows) * _DRAWS_PER_FREQUENT_KEY
        sampled = self.rows.select(*self._keys).sample(
            min(sample_size / max(self.rows.count(), 1), 1.0), seed=0
        )
        return materialize(sampled, "key-sample") if self._shared else sampled


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named key columns, keeping the key columns of `rows`. Any key in `rows` may be skewed.

    AQE splits a skewed partition only if each side comes directly from its own shuffle and no downstream
    operator relies on the join's partitioning. That fails when `table` is aggregated by the join key, or
    when consecutive joins use the same key. Also joining on a hash of the key prevents such partitioning reuse.
    """
    right_key_names = {key: f"_their_{key}" for key in keys}
    key_pairs = [
        (col(key), col(right_key)) for key, right_key in right_key_names.items()
    ]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    seed = lit(",".join(table.columns))
    cast_keys = [
        col(right_key).try_cast(rows.schema[key].dataType)
        for key, right_key in right_key_names.items()
    ]
    same_hash = xxhash64(seed, *keys) == xxhash64(seed, *cast_keys)
    return rows.join(
        table.withColumnsRenamed(right_key_names), [same_hash, *conditions], how
    ).drop(*right_key_names.values())


def left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    origin: DataFrame | JoinKeySample | None = None,
) -> DataFrame:
    """Left join to a table with few rows per key, using `skew_aware_join` if `origin` is given."""
    if fits_broadcast(table):
        value_columns = [name for name in table.columns if name not in keys]
        return rows.join(table, list(keys), "left").select(
            *rows.columns, *value_columns
        )
    join_fn = partial(join_on, keys=keys)
    return (
        join_fn(rows, table)
        if origin is None
        else skew_aware_join(rows, table, keys, join_fn, origin)
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    origin: DataFrame | JoinKeySample,
) -> DataFrame:
    """Apply `join_fn(rows, table)`, a left or inner join on at least `keys`, without shuffling hot-key rows.

    AQE splits a skewed partition only once it reaches hundreds of compressed megabytes, which is millions
    of rows for one task. Here the rows with the most frequent keys are instead broadcast-joined to the matching
    subset of `table`. Key frequencies come from `origin`, which is `rows` before any other join. It is scanned
    several times, so it should be read directly from storage. Consecutive joins can share a `JoinKeySample`.
    """
    if fits_broadcast(table):
        return join_fn(rows, table)
    if not isinstance(origin, JoinKeySample):
        origin = JoinKeySample(origin, keys)
    full_table = _with_shuffle_hash_hint(table, origin.rows)
    hot_key_names = [f"_frequent_{key}" for key in keys]
    is_hot_key = [
        col(key).eqNullSafe(col(name)) for key, name in zip(keys, hot_key_names)
    ]
    # Write few files, because their footers count towards the size checked against the broadcast threshold.
    num_files = min(
        _estimated_bytes(table) // _FILE_BYTES + 1, _shuffle_partitions(table)
    )
    max_keys = _max_hot_keys(table)
    while max_keys > 0:
        hot_keys = _find_hot_keys(origin.sample, keys, max_keys).toDF(*hot_key_names)
        hot_table = materialize(
            table.join(hot_keys, is_hot_key, "left_semi").repartition(num_files),
            "frequent-rows",
        )
        if fits_broadcast(hot_keys) and fits_broadcast(hot_table):
            hot_rows, cold_rows = (
                rows.join(hot_keys, is_hot_key, how)
                for how in ("left_semi", "left_anti")
            )
            return join_fn(hot_rows, hot_table).unionByName(
                join_fn(cold_rows, full_table)
            )
        # The matching rows are too wide or too many to broadcast, so retry with fewer keys.
        max_keys //= 16
    return join_fn(rows, full_table)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    origin: DataFrame | JoinKeySample | None = None,
    crowded_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left join to a table that may have duplicate keys, returning one row per match and nulls for unmatched rows.

    Spark cannot split the right side of a left join. If `table` has a skewed key, matched rows come from an inner
    join, which can be split on either side, and unmatched rows from an anti join. See `left_join` for `origin`.
    """
    if fits_broadcast(table) or not has_skewed_key(table, keys, crowded_rows):
        return left_join(rows, table, keys, origin=origin)
    unmatched = join_on(rows, table.select(*keys).distinct(), keys, "left_anti")
    return join_on(rows, table, keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def expanding_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    origin: DataFrame | JoinKeySample | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a `lookup` with tasks sized by their output, at the cost of counting the rows per key in `table`.

    AQE only sees input sizes, so it misses the fanout of a frequent key with a few hundred matches. High-fanout
    keys are split off from both sides and use a fragment-replicate join; all other rows use a regular left join.
    """
    key_counts = table.select(*keys).dropna().groupBy(*keys).count()
    fanout_keys = key_counts.where(col("count") > HIGH_FANOUT_THRESHOLD).select(*keys)
    if fanout_keys.isEmpty():
        return left_join(rows, table, keys, origin=origin)
    fanout_keys = materialize(fanout_keys, "multiplying-keys")
    regular_sides = (
        join_on(side, fanout_keys, keys, "left_anti") for side in (rows, table)
    )
    fanout_sides = (
        materialize(join_on(side, fanout_keys, keys, "left_semi"), "multiplying-rows")
        for side in (rows, table)
    )
    return left_join(*regular_sides, keys, origin=origin).unionByName(
        _fragment_replicate_join(*fanout_sides, keys, tile_side)
    )


def prefilter_by_keys(table: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter a large `table` to the keys a small batch will look up. `lookup_keys` has only the key columns.

    A broadcast semi join avoids shuffling the table for every batch. The table is returned unfiltered if it is
    small enough to broadcast, or if the keys are too large to broadcast.
    """
    if fits_broadcast(table):
        return table
    keys = materialize_with_stats(lookup_keys.distinct(), "sought-keys")
    return (
        materialize(table.join(keys, keys.columns, "left_semi"), "sought-rows")
        if fits_broadcast(keys)
        else table
    )


def unmatched_keys(source_keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Return the distinct, null-free `source_keys` missing from `reference_keys`. Both have only the key columns.

    Aggregates instead of joining: a stored key column is estimated so small that Spark would broadcast millions of keys.
    """
    all_keys = (
        source_keys.dropna()
        .withColumn("_known", lit(False))
        .unionByName(reference_keys.withColumn("_known", lit(True)))
    )
    return (
        all_keys.groupBy(*source_keys.columns)
        .agg(bool_or("_known").alias("_known"))
        .where(~col("_known"))
        .drop("_known")
    )


def has_skewed_key(table: DataFrame, keys: Sequence[str], crowded_rows: int) -> bool:
    """Estimate whether any key has more than `crowded_rows` rows.

    Sampling avoids shuffling all keys. The estimate affects only the query plan, never the result.
    """
    fraction = min(_PROBED_ROWS / crowded_rows, 1.0)
    key_counts = (
        table.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    )
    return not key_counts.where(col("count") > crowded_rows * fraction).isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def materialize_with_stats(df: DataFrame, label: str) -> DataFrame:
    """Materialize a small result of a large input so that Spark knows its actual size and can broadcast it.

    The size estimate for an aggregate is proportional to its input, and by the time AQE has runtime
    statistics, it has already shuffled the other side of the join.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _max_hot_keys(df: DataFrame) -> int:
    return _broadcast_threshold(df) // _BYTES_PER_FREQUENT_KEY


def _find_hot_keys(sample: DataFrame, keys: Sequence[str], max_keys: int) -> DataFrame:
    """Return the most frequent keys in a sample. They affect only the query plan, never the result."""
    repeated_keys = sample.groupBy(*keys).count().where(col("count") > 1)
    return materialize(
        repeated_keys.orderBy(desc("count")).limit(max_keys).select(*keys),
        "frequent-keys",
    )


def _with_shuffle_hash_hint(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if `table` is by far the smaller side, to avoid sorting `rows`."""
    is_small = _estimated_bytes(table) <= min(
        _shuffle_partitions(table) * _HASH_BUILD_BYTES, _estimated_bytes(rows) // 3
    )
    return table.hint("shuffle_hash") if is_small else table


def _fragment_replicate_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int
) -> DataFrame:
    """Inner join two materialized tables.

    Each row is assigned to one fragment of its own side and replicated to every fragment of the other.
    """
    left_counts = left.groupBy(*keys).agg(count("*").alias("_left"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("_right"))
    key_counts = materialize(left_counts.join(right_counts, list(keys)), "key-sizes")
    num_tasks = ceil(
        (key_counts.agg(F.sum(col("_left") * col("_right"))).first()[0] or 0)
        / TASK_ROWS
    )
    tile_keys = [*keys, "_left_lane", "_right_lane"]

    def assign_tiles(
        side: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        # The file position distinguishes even duplicate rows and is deterministic across task retries.
        hashed = side.withColumn(
            "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        fragment = pmod("_place", F.ceil(col(count_col) / tile_side)).alias(
            f"{count_col}_lane"
        )
        other_fragment = explode(
            sequence(lit(0), F.ceil(col(other_count_col) / tile_side) - 1)
        ).alias(f"{other_count_col}_lane")
        replicated = join_on(hashed, key_counts, keys, "inner").select(
            *side.columns, fragment, other_fragment
        )
        return repartition_for_fanout(replicated, *tile_keys, at_least=num_tasks)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), tile_keys
    )
    return joined.drop("_left_lane", "_right_lane")

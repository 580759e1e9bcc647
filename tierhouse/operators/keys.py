"""Dense surrogate keys without the single-task bottleneck of a global `row_number()`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnull,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tierhouse.operators.joins import HOT_KEY_ROW_THRESHOLD, has_skewed_key, join_on
from tierhouse.operators.partitions import COPIES_PER_CHUNK
from tierhouse.session import run_in_parallel
from tierhouse.sources.frames import union_all
from tierhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the partition ID in its high bits and the row position in these low bits.
_POSITION_BITS = 33
# A view splits its rows into at most 2 ** _RANGE_BITS ranges, plus as many again for heavily duplicated rows.
_RANGE_BITS = 12


def add_surrogate_key(
    df: DataFrame, order: Sequence[str], key: str, first: int = 1
) -> DataFrame:
    """Prepend a `key` column that numbers the rows from `first` by `order`, ascending with nulls first.

    Rows are range-partitioned, sorted and materialized with their position in the partition. The key is that
    position plus the row counts of the preceding partitions. Range bounds are sampled, so positions are stable
    only once materialized. The numbering is deterministic if rows that tie on `order` are identical.
    """
    # Including the source partition ID lets even heavily duplicated rows span several ranges.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    indexed = partitioned.sortWithinPartitions(*order).select(
        monotonically_increasing_id().alias(key), *df.columns
    )
    materialized = materialize(indexed, key)

    partition_id = shiftright(key, _POSITION_BITS).cast("int")
    # Collects only one count per partition.
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets, next_key = [], first
    for partition in range(max(partition_sizes, default=0) + 1):
        offsets.append(next_key - (partition << _POSITION_BITS))
        next_key += partition_sizes.get(partition, 0)
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return materialized.withColumn(key, col(key) + offset)


def add_group_row_number(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group as `output_col`. Unlike a window, this lets a group span many tasks."""
    indexed = add_surrogate_key(df, [*groups, *order], "_place")
    group_offsets = indexed.groupBy(*groups).agg(F.min("_place").alias("_start"))
    with_offsets = join_on(indexed, group_offsets, groups, nulls_match=True)
    return with_offsets.select(
        *df.columns, (col("_place") - col("_start")).alias(output_col)
    )


def add_stable_surrogate_key(
    df: DataFrame,
    previous_df: DataFrame,
    match_keys: Sequence[Sequence[str]],
    order: Sequence[str],
    key: str,
    first_new: int,
) -> DataFrame:
    """Add a key like `add_surrogate_key`, but reuse the `key` of each row's match in `previous_df`.

    Identical rows are matched first. The remaining rows are matched on the first list of columns in
    `match_keys`, then on the next, and so on; multiple matches are paired one-to-one by `order`. Unmatched
    rows are numbered from `first_new`.
    """
    spark = df.sparkSession
    columns = df.columns
    matched_dfs = []
    for match_columns in (columns, *match_keys):
        join_keys = [*match_columns, "_turn"]
        tiebreakers = [name for name in order if name not in match_columns]
        sides = (df, tiebreakers), (
            previous_df.select(key, *columns),
            [*tiebreakers, key],
        )
        new_df, old_df = run_in_parallel(
            spark,
            (
                partial(_with_occurrence_index, side, match_columns, order_by)
                for side, order_by in sides
            ),
        )
        # The two sides are similar in size, so a broadcast would collect one of them in full for little gain.
        new_df = new_df.hint("merge")
        old_df = old_df.hint("merge")
        joined, previous_df = run_in_parallel(
            spark,
            [
                partial(
                    materialize,
                    join_on(
                        new_df,
                        old_df.select(key, *join_keys),
                        join_keys,
                        nulls_match=True,
                    ),
                    "paired",
                ),
                partial(
                    materialize,
                    join_on(
                        old_df,
                        new_df.select(*join_keys),
                        join_keys,
                        "left_anti",
                        nulls_match=True,
                    ),
                    "unpaired",
                ),
            ],
        )
        matched_dfs.append(joined.dropna(subset=key).select(key, *columns))
        df = joined.where(col(key).isNull()).select(*columns)
        if previous_df.isEmpty():
            break
    return union_all([*matched_dfs, add_surrogate_key(df, order, key, first_new)])


def _with_occurrence_index(
    df: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number per group as `_turn`.

    A range sort collects a sample of full rows, so `add_group_row_number` is used only if a group is skewed.
    """
    if has_skewed_key(
        df.select(xxhash64(*groups).alias("_group")), ["_group"], HOT_KEY_ROW_THRESHOLD
    ):
        return add_group_row_number(df, groups, order, "_turn")
    window = Window.partitionBy(*groups).orderBy(*(order or groups))
    return df.withColumn("_turn", row_number().over(window).cast("bigint") - 1)


def find_changed_groups(
    before: DataFrame, after: DataFrame, group_col: str
) -> DataFrame:
    """Return the `group_col` values whose rows differ in the columns of `after`. Shuffles only a checksum per group."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*after.columns, *map(isnull, after.columns)).cast("decimal(20)")
    signed_hashes = after.select(group_col, row_hash.alias("_hash")).union(
        before.select(group_col, -row_hash)
    )
    return (
        signed_hashes.groupBy(group_col)
        .agg(F.sum("_hash").alias("_hash"))
        .where(col("_hash") != 0)
        .select(group_col)
    )


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


def build_surrogate_key_sql(
    source_sql: str,
    columns: Sequence[str],
    order: Sequence[str],
    key: str,
    copies: str = "1",
) -> str:
    """Build a view query that numbers the rows of `source_sql` like `add_surrogate_key`, without materializing.

    The expression `copies` is the number of rows each source row represents. Identical rows are numbered as one run
    and exploded only at the end; very long runs are split into several, which get their own ranges. Range bounds
    are sampled from the runs by hash, so they are the same wherever they are evaluated, and each run is assigned a
    range by binary search. Bounds and offsets have one row per range. Offsets are derived from the numbered runs, so
    a query that selects only the key and columns of `order` computes both from a single shuffle.
    """
    select_list = ", ".join(columns)
    order_by = ", ".join(order)
    num_bounds = (1 << _RANGE_BITS) - 1
    search_steps = ", ".join(str(1 << bit) for bit in reversed(range(_RANGE_BITS + 1)))
    binary_search = f"aggregate(array({search_steps}), 0, (n, step) -> IF(get(_bounds, n + step - 1) <= _place, n + step, n))"
    return f"""
        WITH runs AS (
            SELECT {select_list}, struct({order_by}, _start) AS _place, least(_rows - _start, {COPIES_PER_CHUNK}) AS _copies
            FROM (SELECT {select_list}, sum({copies}) AS _rows FROM ({source_sql}) GROUP BY {select_list})
            LATERAL VIEW explode(sequence(0, _rows - 1, {COPIES_PER_CHUNK})) AS _start
        ), drawn AS (
            SELECT min(struct(xxhash64(_place), _place))._place AS _bound
            FROM runs GROUP BY pmod(xxhash64(_place), {num_bounds}) + IF(_place._start = 0, 0, {num_bounds})
        ), bounds AS (
            SELECT sort_array(collect_list(_bound)) FROM drawn
        ), ranged AS (
            SELECT {select_list}, _copies, coalesce({binary_search}, 0) AS _range
            FROM (SELECT *, (SELECT * FROM bounds) AS _bounds FROM runs)
        ), numbered AS (
            SELECT *, sum(_copies) OVER (PARTITION BY _range ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS _last
            FROM ranged
        ), offsets AS (
            SELECT _range AS _range_no, sum(max(_last)) OVER (ORDER BY _range) - max(_last) AS _before
            FROM numbered GROUP BY _range
        )
        SELECT /*+ BROADCAST(offsets) */ _before + _last - _copy AS {key}, {select_list}
        FROM numbered LEFT JOIN offsets ON _range = _range_no
        LATERAL VIEW explode(sequence(0, _copies - 1)) AS _copy
    """

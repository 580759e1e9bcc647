"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into fixed-size blocks, and the mix is a sequence of slots holding one block each.
Block j (zero-based) of a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Assigning each slot to the released block with the earliest deadline meets all deadlines, so after t slots every
source deviates from its target w * t by less than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, chain
from math import ceil, gcd, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierhouse.functions.amounts import integer_divide
from tierhouse.llm.documents import (
    DocumentKey,
    pack_columns,
    text_byte_length,
    unpack_columns,
)
from tierhouse.llm.tasks import materialize_to_storage
from tierhouse.operators.joins import join_on
from tierhouse.sources.frames import create_summary_df

# Weights are rounded to multiples of 1 / SCHEDULE_PERIOD, which keeps percentages, thirds and sevenths exact. The
# schedule repeats with this period, so one period is enough to place any block. Also caps the number of sources.
SCHEDULE_PERIOD = 50_400
# Approximate number of documents per bucket when computing a source's cumulative size.
BUCKET_ROWS = 20_000

Source = str | None


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[Source, float] | None = None,
    *,
    budget: float | None = None,
    exponent: float = 0.5,
    epochs: int = 1,
    size: Column | None = None,
    block_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Schedule `docs_df` (`doc_id`, `text`, `source`, ...) so that every range of the mix has the target weights.

    `weights` are relative and default to `compute_temperature_weights` with `exponent`. They apply to `size`, which
    is at least 1 per row and defaults to the text's byte length plus one. `block_size` uses the same unit and
    defaults to the mean document size. A document belongs to the block in which it starts. Each source is used for
    at most `epochs` passes. The mix is `budget` times the input size, and an exhausted source leaves its slots
    empty. Without a budget, the mix ends when the first source is exhausted.

    Returns every row with its source's rounded `weight`, its `epoch`, its `offset` and `block` in the source, that
    block's `release`, `deadline` and `slot`, and whether the slot is `selected` for the mix. Rows from later epochs
    appear only if selected. To read the mix, order the selected rows by slot and offset.

    Null is treated as a separate source. Sources without a positive weight get no slots. Duplicate rows stay
    adjacent and share an offset. Output columns overwrite input columns of the same name.
    """
    if weights is not None and not all(
        0 <= weight < inf for weight in weights.values()
    ):
        raise ValueError("Weights must be finite and not negative")
    if epochs < 1 or (block_size is not None and block_size < 1):
        raise ValueError("The epochs and the block size must be positive")
    spark = docs_df.sparkSession
    source = col("source").cast("string")
    size = (
        text_byte_length() + 1 if size is None else greatest(size.cast("long"), lit(1))
    )
    packed_df = pack_columns(
        docs_df, source=source, key=DocumentKey.of(docs_df).key, size=size
    )
    doc_sizes_df = materialize_to_storage(
        packed_df.groupBy("source", "key").agg(F.sum("size").alias("size")),
        "document-sizes",
    )
    source_stats = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("units")
    )
    source_stats = source_stats.orderBy("source").take(SCHEDULE_PERIOD + 1)
    if len(source_stats) > SCHEDULE_PERIOD:
        raise ValueError(
            f"At most {SCHEDULE_PERIOD} sources can be mixed; group the small ones first"
        )

    sizes = {row.source: row.size for row in source_stats}
    total_size = sum(sizes.values())
    doc_counts = [row.units for row in source_stats] or [1]
    block_size = block_size or max(total_size // sum(doc_counts), 1)
    if weights is None:
        weights = compute_temperature_weights(
            sizes, exponent, budget and budget / epochs
        )
    quotas = _allocate_quotas(
        {name: weights[name] for name in sizes if weights.get(name, 0) > 0}
    )
    period = sum(quotas.values())
    slots = dict(zip(quotas, schedule_earliest_deadline_first(list(quotas.values()))))

    def find_first_unfilled_slot(name: Source) -> int:
        full_periods, block_in_period = divmod(
            -(-sizes[name] * epochs // block_size), quotas[name]
        )
        return full_periods * period + slots[name][block_in_period]

    num_slots = (
        min(map(find_first_unfilled_slot, quotas), default=0)
        if budget is None
        else ceil(budget * total_size / block_size)
    )
    quota_offsets = accumulate(quotas.values(), initial=0)
    source_plan = [
        (name, sizes[name], quota, offset)
        for (name, quota), offset in zip(quotas.items(), quota_offsets)
    ]
    source_plan = create_summary_df(
        spark, source_plan, "source string, supply long, quota long, first_turn long"
    )
    slot_lookup = {
        "turn": np.arange(period),
        "slot_in_period": np.fromiter(chain(*slots.values()), np.int64),
    }
    slot_lookup = spark.createDataFrame(pa.table(slot_lookup))

    schedule_df = join_on(
        _with_offsets(doc_sizes_df, max(doc_counts), seed),
        broadcast(source_plan),
        ["source"],
        nulls_match=True,
    )
    schedule_df = schedule_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    schedule_df = schedule_df.withColumn(
        "offset", col("offset") + col("epoch") * coalesce("supply", lit(0))
    )
    schedule_df = _schedule_blocks(
        schedule_df.withColumn("block", expr(f"offset div {block_size}")),
        slot_lookup,
        period,
    )
    schedule_df = schedule_df.withColumn(
        "selected", coalesce(col("slot") < num_slots, lit(False))
    )
    output_columns = [
        "weight",
        "epoch",
        "offset",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
    ]
    schedule_df = schedule_df.where(col("selected") | (col("epoch") == 0)).select(
        "source", "key", *output_columns
    )
    joined_df = join_on(
        packed_df.drop("size"),
        materialize_to_storage(schedule_df, "schedule"),
        ["source", "key"],
        "inner",
        nulls_match=True,
    )
    return unpack_columns(joined_df, *output_columns)


def compute_temperature_weights(
    sizes: Mapping[Source, int], exponent: float, budget: float | None = None
) -> dict[Source, float]:
    """Return weights proportional to size ** exponent, to reduce the imbalance between sources.

    With a `budget` (a fraction of the total size), each source is capped at its size and the excess is redistributed.
    """
    raw_weights = {name: size**exponent for name, size in sizes.items()}
    if not budget:
        return raw_weights
    weights = {}
    remaining_budget = budget * sum(sizes.values())
    remaining_weight = sum(raw_weights.values())
    for name in sorted(sizes, key=lambda name: sizes[name] / raw_weights[name]):
        weights[name] = min(
            sizes[name],
            remaining_budget
            * raw_weights[name]
            / max(remaining_weight, raw_weights[name]),
        )
        remaining_budget = remaining_budget - weights[name]
        remaining_weight = remaining_weight - raw_weights[name]
    return weights


def schedule_earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source within one period of `sum(quotas)` slots."""
    period, slots = sum(quotas), [[] for _ in quotas]
    waiting = [(0, source) for source in range(len(quotas))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heappop(waiting)
            deadline = -(-(len(slots[source]) + 1) * period // quotas[source])
            heappush(released, (deadline, source))
        _, source = heappop(released)
        slots[source].append(slot)
        heappush(waiting, (len(slots[source]) * period // quotas[source], source))
    return slots


def _allocate_quotas(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert weights to slot counts per period, with at least one slot per source."""
    total_weight = sum(weights.values())
    quotas = {
        name: max(round(SCHEDULE_PERIOD * weight / total_weight), 1)
        for name, weight in weights.items()
    }
    divisor = gcd(*quotas.values())
    return {name: quota // divisor for name, quota in quotas.items()}


def _with_offsets(
    doc_sizes_df: DataFrame, max_docs_per_source: int, seed: int
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of sizes per shuffled source. Bucketing splits sources across tasks."""
    shuffle_key = xxhash64(lit(seed), "key")
    doc_sizes_df = doc_sizes_df.withColumn(
        "bucket",
        pmod(shuffle_key, lit(max(ceil(max_docs_per_source / BUCKET_ROWS), 256))),
    )
    bucket_sizes_df = doc_sizes_df.groupBy("source", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    bucket_offsets_df = bucket_sizes_df.select(
        "source", "bucket", bucket_offset.alias("before")
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source", "bucket").orderBy(shuffle_key, "key")
    ) - col("size")
    joined_df = join_on(
        doc_sizes_df, bucket_offsets_df, ["source", "bucket"], nulls_match=True
    )
    return joined_df.select(
        "source", "key", (col("before") + offset_in_bucket).alias("offset")
    )


def _schedule_blocks(
    blocks_df: DataFrame, slot_lookup_df: DataFrame, period: int
) -> DataFrame:
    """Add each block's weight, release, deadline and slot. `slot_lookup_df` lists one period's slots by source."""
    period_start = integer_divide(col("block"), col("quota")) * period
    quota = col("quota")
    block_in_period = col("block") % quota
    blocks_df = blocks_df.withColumn("turn", col("first_turn") + block_in_period)
    return blocks_df.join(broadcast(slot_lookup_df), "turn", "left").withColumns(
        {
            "weight": quota / period,
            "release": period_start + integer_divide(block_in_period * period, quota),
            "deadline": period_start
            + integer_divide((block_in_period + 1) * period + quota - 1, quota),
            "slot": period_start + col("slot_in_period"),
        }
    )

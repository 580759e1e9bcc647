"""Distributed lookup of every n-gram in a corpus against a table too large for a single machine.

One row per n-gram would cost about 40 bytes and a sort in each direction. Instead, texts are partitioned into
blocks and hashes into shards. A block sends each shard its distinct hashes in one packed request row, and the shard
responds with one value per hash, in the same order. The block is then cogrouped with its responses and recomputes
its n-grams. A shard receives each n-gram at most once per block, regardless of its frequency.

With millions of shards, each request would hold only about one hash. Above `MAX_FAN_OUT` shards, a group of blocks
therefore shares one relay per shard range, which merges and forwards their requests. This limits fan-out to about
the square root of the shard count and keeps rows at 100 or more hashes for inputs of up to 100 TB.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tierhouse.llm.documents import text_byte_length
from tierhouse.llm.sequences import RaggedArray
from tierhouse.llm.tasks import ship_library

BLOCK_BYTES = 4 << 20
# Blocks can shrink to this size so that small inputs still use all cores.
MIN_BLOCK_BYTES = 256 << 10
# Per-row overhead, excluding the text.
ROW_BYTES = 32
MAX_FAN_OUT = 1 << 15
MAX_FREQUENCY_CLASS = 63

REQUEST_SCHEMA = "asker int, asked int, hashes binary, counts binary"
RESPONSE_SCHEMA = "asker int, asked int, answers binary"

BlockHashFn = Callable[[pa.Table], np.ndarray]
LookupFn = Callable[[np.ndarray], np.ndarray]
FinalizeFn = Callable[[pa.Table, LookupFn], pa.Table]

_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class ShardedLookup:
    """A sharded hash lookup. `answer` maps `REQUEST_SCHEMA` rows to `RESPONSE_SCHEMA` rows with `dtype` values.

    `count` is the number of shards, defaulting to one per block. `answer` also receives the load: the request volume
    per shard (the `asked` column), measured in blocks. If `short` is true, only the low 32 bits of each hash are
    sent to its shard, where about 1 in 10,000 hashes then collides.
    """

    answer: Callable[[DataFrame, float], DataFrame]
    dtype: type
    count: int | None = None
    short: bool = False


def map_blocks_with_lookup(
    rows: DataFrame,
    partition_cols: Sequence[str],
    hash_fn: BlockHashFn,
    lookup: ShardedLookup,
    finalize_fn: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Call `finalize_fn` with each block and a function that looks up values for the block's `hash_fn` hashes.

    `rows` must have a `text` column. It is split into blocks by `partition_cols`, which must not contain hot keys.
    """
    spark = rows.sparkSession
    ship_library(spark)
    total_bytes = rows.agg(F.sum(text_byte_length() + ROW_BYTES)).first()[0] or 1
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        min(n_partitions, ceil(total_bytes / MIN_BLOCK_BYTES)),
    )
    blocks = rows.withColumn(
        "block", pmod(xxhash64(*partition_cols), lit(n_blocks)).cast("int")
    ).groupBy("block")
    n_shards = lookup.count or n_blocks
    shards_per_relay = ceil(sqrt(n_shards)) if n_shards > MAX_FAN_OUT else None
    router = _HashRouter(n_shards, shards_per_relay, lookup.short, lookup.dtype)

    def finalize_block(block, block_responses):
        return finalize_fn(
            block,
            lambda hashes: router.answers_for(
                router.addresses(hashes), block_responses
            ),
        )

    requests = blocks.applyInArrow(
        lambda block: router.ask(block, hash_fn(block)), REQUEST_SCHEMA
    )
    blocks_per_shard = n_blocks / n_shards
    if shards_per_relay:
        requests_by_relay = requests.groupBy("asked")
        shard_responses = lookup.answer(
            requests_by_relay.applyInArrow(
                lambda batch: router.pass_on(batch), REQUEST_SCHEMA
            ),
            blocks_per_shard,
        )
        relays = requests_by_relay.cogroup(shard_responses.groupBy("asker"))
        responses = relays.applyInArrow(
            lambda batch, batch_responses: router.pass_back(batch, batch_responses),
            RESPONSE_SCHEMA,
        )
    else:
        responses = lookup.answer(requests, blocks_per_shard)
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        finalize_block, schema
    )


def map_blocks_with_frequencies(
    rows: DataFrame,
    partition_cols: Sequence[str],
    hash_fn: BlockHashFn,
    finalize_fn: FinalizeFn,
    schema: str,
    *,
    exact: bool,
) -> DataFrame:
    """Call `finalize_fn` with each block and a function that looks up the corpus-wide frequency of its hashes.

    Frequencies are log-scale classes: 0 for a single occurrence, plus 2 for each doubling. If `exact` is false,
    collisions can occasionally overestimate a class but never underestimate it, and equal hashes get equal classes.
    """

    def count_frequencies(requests):
        hashes = RaggedArray.from_binary(
            requests["hashes"], np.uint64 if exact else np.uint32
        )
        _, inverse, totals = _merge_requests(hashes.values, requests)
        classes = np.minimum(np.ceil(2 * np.log2(totals)), MAX_FREQUENCY_CLASS).astype(
            np.uint8
        )
        return answers_to(requests, RaggedArray(classes[inverse], hashes.lengths))

    lookup = ShardedLookup(
        lambda asked, _: asked.groupBy("asked").applyInArrow(
            count_frequencies, RESPONSE_SCHEMA
        ),
        np.uint8,
        short=not exact,
    )
    return map_blocks_with_lookup(
        rows, partition_cols, hash_fn, lookup, finalize_fn, schema
    )


def answers_to(requests: pa.Table, values: RaggedArray) -> pa.Table:
    return requests.select(["asker", "asked"]).append_column(
        "answers", values.to_binary()
    )


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorting by hash also sorts by shard id."""
    return (hashes >> _HALF_HASH_BITS) * np.uint64(n_shards) >> _HALF_HASH_BITS


@dataclass(frozen=True)
class _HashRouter:
    """Routes requests and responses between blocks and shards, encoding hashes as addresses that sort by shard."""

    shards: int
    shards_per_relay: int | None
    short: bool
    dtype: type

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        return (
            get_shard_ids(hashes, self.shards) << _HALF_HASH_BITS
            | hashes.astype(np.uint32)
            if self.short
            else hashes
        )

    def ask(self, block: pa.Table, hashes: np.ndarray) -> pa.Table:
        block_id = block["block"][0].as_py()
        addresses, counts = np.unique(self.addresses(hashes), return_counts=True)
        if not self.shards_per_relay:
            return self._ask_shards(block_id, addresses, counts)
        # Each group of `n_ranges` blocks shares `n_ranges` relays, so a relay handles about one block's worth of hashes.
        n_ranges = ceil(self.shards / self.shards_per_relay)
        relay_ids = (
            block_id // n_ranges * n_ranges
            + self._shards_of(addresses) // self.shards_per_relay
        )
        return _pack_requests(block_id, relay_ids, addresses, counts)

    def pass_on(self, requests: pa.Table) -> pa.Table:
        addresses, _, totals = _merge_requests(
            RaggedArray.from_binary(requests["hashes"], np.uint64).values, requests
        )
        return self._ask_shards(requests["asked"][0].as_py(), addresses, totals)

    def pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        addresses = RaggedArray.from_binary(requests["hashes"], np.uint64)
        return answers_to(
            requests,
            RaggedArray(
                self.answers_for(addresses.values, responses), addresses.lengths
            ),
        )

    def answers_for(self, addresses: np.ndarray, responses: pa.Table) -> np.ndarray:
        values = RaggedArray.from_binary(
            responses.sort_by("asked")["answers"], self.dtype
        ).values
        unique_addresses, inverse = np.unique(addresses, return_inverse=True)
        if len(unique_addresses) != len(values):
            raise RuntimeError("The texts changed between two passes; store them first")
        return values[inverse]

    def _ask_shards(
        self, asker: int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        request_hashes = addresses.astype(np.uint32) if self.short else addresses
        return _pack_requests(asker, self._shards_of(addresses), request_hashes, counts)

    def _shards_of(self, addresses: np.ndarray) -> np.ndarray:
        return (
            addresses >> _HALF_HASH_BITS
            if self.short
            else get_shard_ids(addresses, self.shards)
        )


def _pack_requests(
    asker: int, asked: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one `REQUEST_SCHEMA` row per distinct target in `asked`, which must be sorted in ascending order."""
    targets, lengths = np.unique(asked, return_counts=True)
    return pa.table(
        {
            "asker": np.full(len(targets), asker, np.int32),
            "asked": targets.astype(np.int32),
            "hashes": RaggedArray(hashes, lengths).to_binary(),
            "counts": RaggedArray(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), lengths
            ).to_binary(),
        }
    )


def _merge_requests(
    hashes: np.ndarray, requests: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate `hashes` across requests, returning the unique hashes, inverse indices and total counts."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return (
        unique_hashes,
        inverse,
        np.bincount(
            inverse, RaggedArray.from_binary(requests["counts"], np.uint32).values
        ),
    )

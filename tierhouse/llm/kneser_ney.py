"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it is language-agnostic and needs no vocabulary or word segmentation. Each
n-gram is packed into one big-endian integer. Spark counts and smooths all n-grams in the corpus without pruning,
then stores them in shards of sorted hashes with their log probabilities and log backoff weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from tierhouse.llm.documents import (
    DocumentKey,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tierhouse.llm.exchange import (
    RESPONSE_SCHEMA,
    LookupFn,
    ShardedLookup,
    answers_to,
    get_shard_ids,
    map_blocks_with_lookup,
)
from tierhouse.llm.sequences import RaggedArray, to_contiguous_array, hash_uint64
from tierhouse.llm.tasks import (
    iter_chunk_slices,
    chunked_arrow_udf,
    ship_library,
    materialize_to_storage,
)
from tierhouse.operators.joins import join_on
from tierhouse.sources.frames import union_all

# Start padding and the end marker use two bytes that never occur in UTF-8. Every byte except START can be predicted.
START, END, SYMBOLS = 0xFE, 0xFF, 255
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
SHARD_ENTRIES = 1 << 19
ENTRY_BYTES = 12
BROADCAST_THRESHOLD_BYTES = 64 << 20
# Each shard replica serves roughly this many blocks' worth of lookup requests.
BLOCKS_PER_REPLICA = 2
# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1 << 21


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model. `table` has one row per `shard`, with sorted `hashes` and the matching `logs`."""

    table: DataFrame
    order: int
    entries: int
    shards: int

    def write(self, path: str) -> None:
        metadata = {
            name: lit(getattr(self, name)) for name in ("order", "entries", "shards")
        }
        self.table.withColumns(metadata).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> NgramModel:
        model_df = spark.read.parquet(path)
        metadata = model_df.select("order", "entries", "shards").first() or (1, 0, 1)
        return cls(model_df.select("shard", "hashes", "logs"), *metadata)


@dataclass(frozen=True)
class SortedNgramIndex:
    """An in-memory index of model entries, sorted by hash for binary search."""

    hashes: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, shards: pa.Table) -> SortedNgramIndex:
        shards = shards.sort_by("shard")
        hashes = RaggedArray.from_binary(shards["hashes"], np.uint64).values
        return cls(hashes, RaggedArray.from_binary(shards["logs"], np.float32).values)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the log value for each hash, or NaN if it is not in the index."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan, np.float32)
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.logs[positions], np.float32(np.nan)
        )


def train_ngram_model(docs_df: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on the full `text` of every row, treating null as an empty string.

    There are no hot keys: tasks pre-aggregate counts per n-gram, and a context has at most 255 continuations.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order must be from 1 to 7")
    ship_library(docs_df.sparkSession)
    partial_counts_df = docs_df.select(sanitize_text()).mapInArrow(
        lambda batches: _count_ngrams(batches, order), "gram long, count long"
    )
    counts = {
        order: materialize_to_storage(
            partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")),
            "n-grams",
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = materialize_to_storage(
            _compute_continuation_counts(counts[length + 1], length), "n-grams"
        )
    rare_df = union_all(
        df.where("count <= 4").withColumn("length", lit(length))
        for length, df in counts.items()
    )
    counts_of_counts = {
        (length, count): num_ngrams
        for length, count, num_ngrams in rare_df.groupBy("length", "count")
        .count()
        .collect()
    }

    entry_dfs, probs_df = [], None
    for length in range(1, order + 1):
        order_discounts = discounts(
            {count: counts_of_counts.get((length, count), 0) for count in range(1, 5)}
        )
        probs_df = materialize_to_storage(
            _interpolate_probabilities(
                counts[length], length, order_discounts, probs_df
            ),
            "probabilities",
        )
        entry_dfs.append(
            probs_df.select(col("gram") + _entry_tag(length), F.log("probability"))
        )
        backoffs_df = probs_df.groupBy("context").agg(F.max("backoff").alias("backoff"))
        entry_dfs.append(
            backoffs_df.select(
                col("context") + _entry_tag(length, backoff=True), F.log("backoff")
            )
        )
    return _build_sharded_model(
        union_all(df.toDF("entry", "log") for df in entry_dfs), order
    )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = counts_of_counts
    if not all(n.values()):
        return FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def with_perplexity(
    docs_df: DataFrame,
    model: NgramModel,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add the per-byte `perplexity` of each full `text`, including its end marker. Null is treated as empty.

    Models up to `broadcast_bytes` are broadcast. Larger models stay sharded, and each block of texts looks up its
    distinct n-grams in the shards. Both strategies give identical scores. A corpus grows much faster than its model,
    so shards are replicated as needed to bound the lookup requests per task. Setting `keep_text=False` drops the
    text from the result, which avoids shuffling it again in the join with the scores.
    """
    spark = docs_df.sparkSession
    order = model.order
    drop_col = None if keep_text else "text"
    if model.entries * ENTRY_BYTES <= broadcast_bytes:
        broadcast_index = spark.sparkContext.broadcast(
            SortedNgramIndex.of(model.table.toArrow())
        )
        perplexity_udf = chunked_arrow_udf(
            spark,
            lambda texts: pa.array(
                compute_perplexities(texts, order, broadcast_index.value.find)
            ),
            "double",
        )
        return unpack_columns(
            pack_columns(docs_df, drop_col, perplexity=perplexity_udf(sanitize_text())),
            "perplexity",
        )

    def serve_requests(requests, shard):
        hashes = RaggedArray.from_binary(requests["hashes"], np.uint64)
        return answers_to(
            requests,
            RaggedArray(SortedNgramIndex.of(shard).find(hashes.values), hashes.lengths),
        )

    def score_block(block: pa.Table, lookup_fn: LookupFn) -> pa.Table:
        hashes = _get_required_hashes(block, order)
        scores = compute_perplexities(
            to_contiguous_array(block["text"]),
            order,
            SortedNgramIndex(hashes, lookup_fn(hashes)).find,
        )
        return pa.table({"key": block["key"], "perplexity": scores})

    def query_shards(requests_df: DataFrame, load: float) -> DataFrame:
        num_replicas = ceil(load / BLOCKS_PER_REPLICA)
        salted_df = requests_df.withColumn(
            "copy", pmod(F.hash("asker"), lit(num_replicas))
        )
        replicas_df = model.table.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return (
            salted_df.groupBy("asked", "copy")
            .cogroup(replicas_df.groupBy("shard", "copy"))
            .applyInArrow(serve_requests, RESPONSE_SCHEMA)
        )

    doc_key = DocumentKey.of(docs_df)
    texts_df = doc_key.at_most(
        1, docs_df.select(doc_key.key.alias("key"), sanitize_text().alias("text"))
    )
    get_hashes = partial(_get_required_hashes, order=order)
    sharded_lookup = ShardedLookup(query_shards, np.float32, model.shards)
    scores_df = materialize_to_storage(
        map_blocks_with_lookup(
            texts_df,
            ["key"],
            get_hashes,
            sharded_lookup,
            score_block,
            "key long, perplexity double",
        ),
        "scores",
    )
    return unpack_columns(
        join_on(
            pack_columns(docs_df, drop_col, key=doc_key.key),
            scores_df.hint("shuffle_hash"),
            ["key"],
        ),
        "perplexity",
    )


def compute_perplexities(
    texts: pa.Array, order: int, lookup_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute each text's perplexity, backing off from each distinct n-gram to its longest suffix in the model."""
    ngrams = _extract_ngrams(texts, order)
    encoded = pa.array(ngrams.values).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    log_probs = np.zeros(len(unique_ngrams))
    unmatched = np.arange(len(unique_ngrams))
    for length in range(order, 0, -1):
        suffix_log_probs = lookup_fn(_hash_ngrams(unique_ngrams[unmatched], length))
        log_probs[unmatched] += np.nan_to_num(suffix_log_probs)
        unmatched = unmatched[np.isnan(suffix_log_probs)]
        log_probs[unmatched] += np.nan_to_num(
            lookup_fn(_hash_ngrams(unique_ngrams[unmatched], length, backoff=True))
        )
    log_probs[unmatched] -= log(SYMBOLS)
    return np.exp(
        -ngrams.totals(log_probs[encoded.indices.to_numpy()]) / ngrams.lengths
    )


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Extract the n-gram ending at each byte of each text, including the end marker."""
    text_bytes = RaggedArray.from_binary(texts)
    start = bytes([START] * (order - 1))
    end = bytes([END])
    padded = b"".join(
        part for row in range(len(texts)) for part in (start, text_bytes[row], end)
    ) + bytes(8)
    # Strided view of sliding 8-byte windows; the n-gram is the first `order` bytes of each.
    windows = np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,))
    run_lengths = np.column_stack(
        [text_bytes.lengths + 1, np.full(len(texts), order - 1)]
    ).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return RaggedArray(
        (windows >> np.uint64(64 - 8 * order))[valid_mask], text_bytes.lengths + 1
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.rename_columns({"count_sum": "count"})
            .select(["gram", "count"])
            .to_batches()
        )

    partial_counts = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch[0]):
            ngrams, counts = np.unique(
                _extract_ngrams(batch[0][chunk], order).values.view(np.int64),
                return_counts=True,
            )
            partial_counts.append(pa.table({"gram": ngrams, "count": counts}))
            if sum(map(len, partial_counts)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(partial_counts)
                partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _compute_continuation_counts(higher_order_df: DataFrame, length: int) -> DataFrame:
    """Count the distinct bytes preceding each lower-order n-gram. N-grams at the start of a text use raw counts."""
    suffixes_df = higher_order_df.select(_ngram_suffix(length).alias("gram"), "count")
    at_start = shiftright("gram", 8 * (length - 1)) == START
    return suffixes_df.groupBy("gram").agg(
        F.sum(when(at_start, col("count")).otherwise(1)).alias("count")
    )


def _interpolate_probabilities(
    counts: DataFrame,
    length: int,
    order_discounts: Sequence[float],
    lower_order_df: DataFrame | None,
) -> DataFrame:
    """Compute each n-gram's interpolated `probability` and the `backoff` weight of its `context`."""
    discount = element_at(
        lit(list(order_discounts)), least("count", lit(3)).cast("int")
    )
    context_window = Window.partitionBy("context")
    context_total = F.sum("count").over(context_window)
    terms_df = counts.withColumn("context", shiftright("gram", 8)).withColumns(
        {
            "own": (col("count") - discount) / context_total,
            "backoff": F.sum(discount).over(context_window) / context_total,
        }
    )
    if lower_order_df is None:
        terms_df = terms_df.withColumn("lower", lit(1 / SYMBOLS))
    else:
        suffix_probs_df = lower_order_df.select("gram", "probability").toDF(
            "ending", "lower"
        )
        terms_df = terms_df.withColumn("ending", _ngram_suffix(length - 1)).join(
            suffix_probs_df, "ending"
        )
    probability = col("own") + col("backoff") * col("lower")
    return terms_df.select(
        "gram", "context", "backoff", probability.alias("probability")
    )


def _build_sharded_model(entries_df: DataFrame, order: int) -> NgramModel:
    num_entries = entries_df.count()
    num_shards = max(
        ceil(num_entries / SHARD_ENTRIES),
        entries_df.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_shards(entry_keys):
        return pa.array(
            get_shard_ids(
                hash_uint64(entry_keys.to_numpy().view(np.uint64)), num_shards
            ).astype(np.int32)
        )

    def serialize_shard(shard):
        hashes = hash_uint64(shard["entry"].to_numpy().view(np.uint64))
        sort_indices = np.argsort(hashes)
        log_values = shard["log"].to_numpy().astype(np.float32)[sort_indices]
        binary_columns = {
            "hashes": [hashes[sort_indices].tobytes()],
            "logs": [log_values.tobytes()],
        }
        return pa.table({"shard": shard["shard"][:1], **binary_columns})

    entries_by_shard = entries_df.withColumn(
        "shard", arrow_udf(assign_shards, "int")("entry")
    ).groupBy("shard")
    shards_df = entries_by_shard.applyInArrow(
        serialize_shard, "shard int, hashes binary, logs binary"
    )
    return NgramModel(
        materialize_to_storage(shards_df, "language-model"),
        order,
        num_entries,
        num_shards,
    )


def _get_required_hashes(block: pa.Table, order: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all entries that may be needed to score the block."""
    ngrams = np.unique(
        _extract_ngrams(to_contiguous_array(block["text"]), order).values,
        return_counts=True,
    )[0]
    hash_arrays = [
        _hash_ngrams(ngrams, length, backoff)
        for length in range(1, order + 1)
        for backoff in (False, True)
    ]
    return np.unique(np.concatenate(hash_arrays), return_counts=True)[0]


def _hash_ngrams(ngrams: np.ndarray, length: int, backoff: bool = False) -> np.ndarray:
    """Return the lookup hash for each `length`-byte suffix's probability, or its context's weight if `backoff`."""
    suffixes = ngrams & np.uint64((1 << 8 * length) - 1)
    return hash_uint64(
        (suffixes >> np.uint64(8) if backoff else suffixes)
        + np.uint64(_entry_tag(length, backoff))
    )


def _entry_tag(length: int, backoff: bool = False) -> int:
    """Encode the n-gram length and entry type in the most significant byte of an entry key."""
    return (2 * length + backoff) << 56


def _ngram_suffix(length: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * length) - 1)

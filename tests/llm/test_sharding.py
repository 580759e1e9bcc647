"""Tests for document sharding and shard balance."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    preserves_conflicting_columns,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
)
from tierhouse.llm.queries import balanced_shards
from tierhouse.llm.sharding import shard_documents, write_shards
from tierhouse.session import session_settings


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def compute_shard_imbalance(shards, weight_fn):
    """Return the difference between the largest and smallest shard loads as a fraction of the mean."""
    loads = [sum(map(weight_fn, rows)) for rows in shards.values()]
    return (max(loads) - min(loads)) * len(loads) / sum(loads)


def test_balances_bytes_tokens_and_rows_with_multiple_partitions(spark):
    rng = Random(0)
    fillers = ["a ", "longword ", "x"]
    texts = [
        f"{n} " + rng.choice(fillers) * int(rng.lognormvariate(3, 1.2))
        for n in range(6000)
    ]
    docs = create_documents_df(spark, texts + texts[:300])
    with session_settings(spark, LARGE_TABLE_CONF):
        sharded_df = shard_documents(docs, 5)
        shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(5))
    assert compute_shard_imbalance(shards, lambda row: row.size) < 0.005
    assert (
        compute_shard_imbalance(shards, lambda row: row.n_tokens) < 0.01
        and compute_shard_imbalance(shards, lambda row: 1) < 0.01
    )
    rows_by_id = by_id(sharded_df)
    assert all(
        rows_by_id[doc_id].shard == rows_by_id[6000 + doc_id].shard
        for doc_id in range(300)
    )
    assert_tables_equal(shard_documents(docs.repartition(4), 5), sharded_df)


def test_splits_large_duplicate_group_across_shards(spark):
    texts = ["the same text"] * 2000 + [f"text number {n}" for n in range(4000)]
    assert (
        compute_shard_imbalance(
            group_by_shard(shard_documents(create_documents_df(spark, texts), 8)),
            lambda row: row.size,
        )
        < 0.02
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 1_000_000] * 2
    sharded_df = shard_documents(
        with_conflicting_columns(
            create_documents_df(spark, texts, doc_id=[None, 1] * 12)
        ),
        40,
    )
    expected = [
        (len((text or "").encode()) + 16, len(split_on_whitespace(text)))
        for text in texts
    ]
    assert_rows_equal(sharded_df.select("size", "n_tokens"), expected)
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [
        2
    ] * 12 and preserves_conflicting_columns(sharded_df)


def test_null_token_counts_default_to_zero(spark):
    sharded_df = shard_documents(
        create_documents_df(spark, ["a", "b"]), 2, tokens=lit(None)
    )
    assert_rows_equal(
        sharded_df.select("n_tokens", "shard", "slot"), [(0, 0, 0), (0, 1, 0)]
    )


def test_empty_table(spark, tmp_path):
    assert shard_documents(create_documents_df(spark, []), 40).collect() == []
    assert (
        write_shards(
            create_documents_df(spark, []), str(tmp_path / "shards"), 40
        ).collect()
        == []
    )


def test_write_shards_writes_each_row_once_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(f"text number {n}" for n in range(189))] * 2
    docs = create_documents_df(
        spark,
        texts,
        doc_id=[None, *range(199)] * 2,
        source=["web"] * 200 + [None] * 200,
    )
    output_dir = tmp_path / "shards"
    with session_settings(spark, LARGE_TABLE_CONF):
        manifest = write_shards(
            with_conflicting_columns(docs),
            str(output_dir),
            3,
            tokens=col("n_chars"),
            part_bytes=1500,
        )
    written_df = spark.read.parquet(str(output_dir))
    assert_tables_equal(written_df.select(*docs.columns), docs)
    assert preserves_conflicting_columns(written_df) and manifest.count() == 3
    for shard in manifest.collect():
        files = [
            file
            for n in range(shard.n_parts)
            for file in output_dir.glob(f"shard={shard.shard}/part={n}/*.parquet")
        ]
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) == shard.n_parts > 1 and [
            row["slot"] for row in rows
        ] == list(range(shard.n_rows))
        assert sum(row["n_chars"] for row in rows) == shard.n_tokens
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_documents_df(spark, ["other"]), str(output_dir), 1)


def test_balanced_shards_on_sample_data(spark):
    sharded_df = balanced_shards(spark, data_dir("sf0.1"))
    contents = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows("documents", "sf0.1")
    }
    expected = [
        (doc_id, len(content) + 16, crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    shards = group_by_shard(sharded_df)
    assert (
        sorted(shards) == list(range(40))
        and compute_shard_imbalance(shards, lambda row: row.size) < 0.01
    )
    content_shard_pairs = {
        (contents[row.doc_id], shard) for shard, rows in shards.items() for row in rows
    }
    assert len(content_shard_pairs) == len(set(contents.values()))

"""Tests for the block-wise separator scan against a sequential scan of each token file."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from tests.support import assert_rows_equal
from tierhouse.llm.token_files import count_tokens


def reference_token_counts(file_name, token_ids, separator):
    rows, start = [], 0
    for position, token in enumerate(token_ids):
        if token == separator:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "separator", "block_tokens"),
    [("<u2", 256, 1), ("<u2", 0, 7), (">u4", 70_000, 1 << 22)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, dtype, separator, block_tokens
):
    files = {
        "random.bin": np.random.default_rng(0)
        .choice([1, 2, 257, separator], 500)
        .tolist(),
        "one long 100%.bin": [1] * 300 + [separator],
        "only-separators.bin": [separator] * 15,
        "unterminated.bin": [separator, *[5] * 30],
        "no-separator.bin": [9] * 14,
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        trailing_byte = b"\x01" if name.startswith(("random", "empty")) else b""
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + trailing_byte
        )
    counts_df = count_tokens(spark, str(tmp_path), separator, dtype, block_tokens)
    expected = [
        row
        for name, token_ids in files.items()
        for row in reference_token_counts(name, token_ids, separator)
    ]
    assert_rows_equal(
        counts_df.withColumn("file", substring_index("file", "/", -1)), expected
    )


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).collect() == []

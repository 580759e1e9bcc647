"""Test byte-pair encoding against the tokenizers library and a reference merge implementation."""

from __future__ import annotations

import json
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan
from tierhouse.llm.bpe import (
    BatchTokenizer,
    MergeTable,
    decode_ids,
    encode_texts,
    get_tokenizer_path,
)
from tierhouse.llm.queries import TOKENIZER, encoded_documents
from tierhouse.sources.frames import create_summary_df

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    ".",
    ",",
    "a",
    "B",
    "é",
    "́",
    "Σ",
    "1",
    "</w>",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return (
        path,
        BatchTokenizer(path.read_text(encoding="utf-8")),
        Tokenizer.from_file(str(path)),
    )


def apply_reference_merges(word, merges):
    parts = list(word)
    while ranks := [
        (merges.index(pair), pos)
        for pos in range(len(parts))
        if (pair := parts[pos : pos + 2]) in merges
    ]:
        pos = min(ranks)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_reference_for_random_merges(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for _ in range(100):
        word = "".join(rng.choices("aab", k=rng.randint(1, 30)))
        assert [
            tokens[token_id] for token_id in table.encode(word)
        ] == apply_reference_merges(word, merges)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=4)
        ).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    _, tokenizer, reference = both
    batch_ids = tokenizer.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert batch_ids.to_lists().to_pylist() == expected
    assert tokenizer.decode(batch_ids).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_encodes_and_decodes_edge_case_and_long_texts_in_spark(spark, both):
    path, _, reference = both
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        "ab" * 20_000,
        generate_text(Random(0), 400_000),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(create_documents_df(spark, texts)), path
    )
    rows_by_id = by_id(decode_ids(encoded_df, path))
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        row = rows_by_id[doc_id]
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            reference.decode(ids, skip_special_tokens=False),
        )
    assert preserves_conflicting_columns(encoded_df.drop("ids", "n_tokens"))


def test_packed_ids_round_trip_with_special_tokens_as_text(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b"]
    encoded_df = encode_texts(
        create_documents_df(spark, texts), path, special_tokens=False, packed=True
    )
    rows = decode_ids(encoded_df, path).collect()
    assert all(
        row.decoded == (row.text or "") and 50256 not in np.frombuffer(row.ids, "<u4")
        for row in rows
    )


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_summary_df(
        spark, [(None,), ([],), ([64, None, -5, 999_999, 65],)], "ids array<int>"
    )
    assert_rows_equal(
        decode_ids(ids_df, get_tokenizer_path(TOKENIZER)).select("decoded"),
        [("",), ("",), ("a b",)],
    )


def test_empty_table(spark):
    assert (
        encode_texts(
            create_documents_df(spark, []), get_tokenizer_path(TOKENIZER), decode=True
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    spec = json.loads(get_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        BatchTokenizer(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))


def test_query_matches_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    expected = []
    for doc in read_sample_rows("documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = encoded_documents(spark, data_dir("sf0.01"))
    assert_rows_equal(result_df, expected)
    assert get_physical_plan(result_df).count(
        "apply("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)

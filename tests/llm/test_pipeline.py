"""Test each corpus pipeline stage on synthetic documents with injected data quality issues."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan
from tierhouse.llm.bpe import get_tokenizer_path
from tierhouse.llm.queries import TOKENIZER
from tierhouse.llm.tasks import materialize_to_storage


def test_stages_remove_injected_defects_and_preserve_clean_text(spark):
    rng = Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(60)] + [
        generate_text(rng, 200, ["sch", "ung", "ei", "ü"]) for _ in range(40)
    ]
    passage, prefix, suffix = (generate_text(rng, 60) for _ in range(3))
    dirty_texts = [
        None,
        "12 34",
        clean_texts[0],
        make_near_duplicate(rng, clean_texts[1], 2),
        f"{prefix}\n{passage}",
        f"{passage}\n{suffix}",
    ]
    sources = ["rare" if doc_id % 10 == 0 else "common" for doc_id in range(106)]
    docs = create_documents_df(
        spark,
        clean_texts + dirty_texts,
        lang=["en"] * 60 + ["de"] * 39 + [None] * 7,
        source=sources,
    )
    stage_outputs = []
    for name, stage in STAGES:
        result_df = stage(spark, stage_outputs[-1] if stage_outputs else docs, "")
        assert get_physical_plan(result_df).count("EvalPython") <= 1
        stage_outputs.append(materialize_to_storage(result_df, name))
    assert all(result_df.dtypes == docs.dtypes for result_df in stage_outputs[:-1])
    lang_filtered, doc_deduped, passage_deduped, mixed, encoded = map(
        by_id, stage_outputs
    )

    assert (
        set(lang_filtered) == set(range(106)) - {100, 101}
        and lang_filtered[99].lang == "de"
    )
    assert set(doc_deduped) == set(lang_filtered) - {102, 103}
    assert {doc_id: row.text for doc_id, row in passage_deduped.items()} == dict(
        enumerate(clean_texts)
    ) | {104: prefix, 105: suffix}
    assert all(row.n_chars == len(row.text) for row in passage_deduped.values())
    source_counts = Counter(row.source for row in mixed.values())
    assert source_counts["rare"] >= 9 and 65 <= source_counts["common"] <= 78
    reference = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    assert {doc_id: row.ids for doc_id, row in encoded.items()} == {
        doc_id: reference.encode(row.text).ids for doc_id, row in mixed.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 100_000)] * 2
    edge_case_df = create_documents_df(
        spark,
        texts,
        doc_id=[None, 1, 2] * 8,
        lang=[None, "en"] * 12,
        source=[None, "a"] * 12,
    )
    docs = with_conflicting_columns(edge_case_df).withColumns(
        {name: lit("mine") for name in ("score", "n_words", "slot")}
    )
    result_df = materialize_to_storage(stage(spark, docs, ""), "odd")
    assert (
        preserves_conflicting_columns(result_df)
        and result_df.select("score", "n_words", "slot").distinct().count() == 1
    )
    assert stage is STAGES[-1][1] or result_df.dtypes == docs.dtypes
    assert stage(spark, create_documents_df(spark, []), "").collect() == []


def test_pipeline_runs_end_to_end_on_sample_data(spark):
    rows_by_id = by_id(run(spark, data_dir("sf0.001")))
    assert len(rows_by_id) > 100 and all(
        row.n_tokens == len(row.ids) > 0 for row in rows_by_id.values()
    )

"""Test language identification accuracy on held-out texts."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir
from tierhouse.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tierhouse.llm.queries import document_languages

# Three synthetic languages that share many syllables.
SYLLABLES = {
    "aa": "ka lo mi ne pu ra".split(),
    "bb": "ka lo mi ne si tö".split(),
    "cc": "ka lo ne pu si vu".split(),
}
FAST_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14, steps=400)


def generate_labelled_texts(rng, n_texts, min_words, max_words):
    languages = rng.choices(list(SYLLABLES), k=n_texts)
    return [
        generate_text(rng, rng.randint(min_words, max_words), SYLLABLES[language])
        for language in languages
    ], languages


@pytest.fixture(scope="module")
def model(spark):
    texts, languages = generate_labelled_texts(Random(0), 300, 20, 80)
    docs = create_documents_df(
        spark, [*texts, None, "123", "unlabelled"], lang=[*languages, "xx", "xx", None]
    )
    return train_language_model(docs, FAST_TRAINING_CONFIG)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    texts, languages = generate_labelled_texts(Random(1), 4000, 1, 4)
    predictions = model.predict(pa.array(texts), 0.65)
    is_correct = np.array(predictions.field("lang_pred").to_pylist()) == languages
    scores = predictions.field("score").to_numpy()
    rejected = predictions.field("rejected").to_numpy(zero_copy_only=False)
    assert abs(scores.mean() - is_correct.mean()) < 0.04
    assert is_correct[rejected].mean() < 0.7 and is_correct[~rejected].mean() > 0.88


def test_handles_edge_case_long_and_unknown_language_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ½ ́",
        "это другое письмо",
        generate_text(Random(2), 400_000, SYLLABLES["bb"]),
    ]
    result_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts)), model
    )
    predictions = by_id(result_df)
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predictions[doc_id].lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= predictions[doc_id].score <= 1
        )
        assert has_letter or (
            predictions[doc_id].score,
            predictions[doc_id].rejected,
        ) == (0, True)
    unknown_lang_row = predictions[len(texts) - 2]
    long_text_row = predictions[len(texts) - 1]
    assert unknown_lang_row.rejected and (
        long_text_row.lang_pred,
        long_text_row.rejected,
    ) == ("bb", False)
    assert preserves_conflicting_columns(result_df)


def test_training_is_invariant_to_ids_duplicates_and_partitioning(spark):
    texts, languages = generate_labelled_texts(Random(3), 60, 20, 40)
    config = TrainingConfig(buckets=1 << 12, steps=50, texts_per_language=10)
    baseline_model = train_language_model(
        create_documents_df(spark, texts, lang=languages), config
    )
    retrained_model = train_language_model(
        create_documents_df(
            spark, texts[::-1] * 2, lang=languages[::-1] * 2
        ).repartition(5),
        config,
    )
    assert np.array_equal(baseline_model.embeddings, retrained_model.embeddings)


def test_training_includes_rare_language_under_small_byte_limit(spark):
    rng = Random(4)
    texts = [generate_text(rng, 40, SYLLABLES["aa"]) for _ in range(500)] + [
        generate_text(rng, 40, SYLLABLES["bb"])
    ]
    docs = create_documents_df(spark, texts, lang=["aa"] * 500 + ["bb"])
    assert train_language_model(
        docs, TrainingConfig(steps=10, max_bytes=4000)
    ).languages == ("aa", "bb")


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = train_language_model(create_documents_df(spark, []))
    result_df = identify_languages(
        create_documents_df(spark, ["word", None]), untrained_model
    )
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"),
        [("und", 0.0, False), ("und", 0.0, True)],
    )
    assert (
        identify_languages(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_sample_data(spark):
    predictions = by_id(document_languages(spark, data_dir("sf0.01")))
    docs = read_sample_rows("documents")
    assert all(
        predictions[doc["doc_id"]].held_out
        == (crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        for doc in docs
    )
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row.rejected for row in predictions.values()) <= 0.02 * len(docs)

"""Language identification with a linear softmax over averaged hashed subword embeddings (Joulin et al., 2016)."""

from __future__ import annotations

import pickle
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, xxhash64

from tierhouse.llm.documents import (
    pack_columns,
    text_byte_length,
    unpack_columns,
    sanitize_text,
)
from tierhouse.llm.sequences import RaggedArray, hash_uint64, split_words
from tierhouse.llm.tasks import (
    iter_chunk_slices,
    chunked_arrow_udf,
    ship_library,
    materialize_to_storage,
    to_struct_array,
)
from tierhouse.operators.joins import join_on
from tierhouse.sources.frames import create_summary_df

UNDETERMINED = "und"
# Subword lengths, including the word boundary markers.
SUBWORD_LENGTHS = (2, 3, 4)
MAX_EXCERPT_WORDS = 16
# Every nth text of each language is held out from training for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and SGD hyperparameters."""

    buckets: int = 1 << 18
    dimensions: int = 16
    texts_per_language: int = 1000
    max_texts: int = 100_000
    max_bytes: int = 32 << 20
    steps: int = 1500
    batch: int = 32
    rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `embeddings` has one row per subword bucket, and `weights` one column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    # Calibration multiplies the logits of a text with n subwords by sharpness * n / (n + half_length).
    sharpness: float = 1.0
    half_length: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's raw logits and subword count. The count is 0 only for texts with no letters."""
        words, vocabulary = split_words(texts)
        word_indices, bucket_ids = _hash_subwords(vocabulary, len(self.embeddings))

        def sum_per_text(subword_values: np.ndarray | None) -> np.ndarray:
            return words.totals(
                np.bincount(word_indices, subword_values, len(vocabulary))[words.values]
            )

        subword_counts = sum_per_text(None)
        embedding_sums = np.column_stack(
            [sum_per_text(component[bucket_ids]) for component in self.embeddings.T]
        )
        return (
            embedding_sums / np.maximum(subword_counts, 1)[:, None] @ self.weights,
            subword_counts,
        )

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_length))[
                :, None
            ]
        )

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        logits, subword_counts = self.logits(texts)
        probabilities = self.probabilities(logits, subword_counts)
        has_letters = subword_counts > 0
        is_trained = self.languages != (UNDETERMINED,)
        scores = probabilities.max(axis=1) * (has_letters & is_trained)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letters, predictions, UNDETERMINED),
            score=scores,
            rejected=~has_letters | ((scores < min_score) & is_trained),
        )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add the predicted language of each full `text` as `lang_pred` and its calibrated probability as `score`.

    Texts scoring below `min_score`, typically very short or in an unknown script, are marked `rejected`. Null texts
    and texts with no letters are labelled `und`, score 0 and are rejected. A model trained without labels predicts
    `und` for every row and rejects only null or letterless texts. Rows are scored independently with no shuffle, and
    the model size is fixed by `TrainingConfig`. Output columns overwrite input columns of the same name.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    predict_udf = chunked_arrow_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.predict(texts, min_score),
        "lang_pred string, score double, rejected boolean",
    )
    output_columns = {
        name: col("found")[name] for name in ("lang_pred", "score", "rejected")
    }
    return unpack_columns(
        pack_columns(docs_df, found=predict_udf(sanitize_text())), **output_columns
    )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on `text` and `lang` in a single task, using a sample within the limits in `config`.

    Rows with no language or no letters are ignored, and duplicates count once. Sampling uses content hashes and
    goes round-robin across languages, so it is independent of ids and partitioning.
    """

    def fit_partition(batches):
        texts_by_language = {}
        for row in sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter("lang", "draw"),
        ):
            texts_by_language.setdefault(row["lang"], []).append(row["text"])
        yield pa.record_batch(
            {"model": [pickle.dumps(_fit_model(texts_by_language, config))]}
        )

    sample_df = _sample_training_data(labelled_df, config)
    if sample_df is None:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, 1), np.float32), np.zeros((1, 1), np.float32)
        )
    ship_library(labelled_df.sparkSession)
    return pickle.loads(
        sample_df.repartition(1)
        .mapInArrow(fit_partition, "model binary")
        .collect()[0]
        .model
    )


def _fit_model(sample: dict[str, list[str]], config: TrainingConfig) -> LanguageModel:
    rng = np.random.default_rng(config.seed)
    holdout_texts = [
        texts[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE] for texts in sample.values()
    ]
    train_texts = [
        [text for n, text in enumerate(texts, 1) if n % CALIBRATION_STRIDE]
        for texts in sample.values()
    ]
    embeddings, weights = _run_sgd(_ExcerptSampler(train_texts), config, rng)
    if len(sample) < config.dimensions:
        embeddings = embeddings @ weights
        weights = np.eye(len(sample), dtype=np.float32)
    return _calibrate_temperature(
        LanguageModel(tuple(sample), np.asfortranarray(embeddings), weights),
        holdout_texts,
        rng,
    )


def _sample_training_data(
    labelled_df: DataFrame, config: TrainingConfig
) -> DataFrame | None:
    """Return sampled `lang`, `text` and `draw`, or None if empty. Sizes are collected first to enforce `max_bytes`."""
    is_eligible = (
        col("lang").isNotNull()
        & col("text").rlike(r"\p{L}")
        & (text_byte_length() <= config.max_bytes // 8)
    )
    eligible_df = labelled_df.where(is_eligible).select(
        "lang", sanitize_text().alias("text"), xxhash64("lang", "text").alias("draw")
    )
    sizes_df = materialize_to_storage(
        eligible_df.select("lang", "draw", text_byte_length().alias("size")).distinct(),
        "labelled-texts",
    )
    # Hashes are uniform, so each one approximates its text's rank. Prefilter on that to keep window partitions small.
    with_counts_df = join_on(sizes_df, sizes_df.groupBy("lang").count(), ["lang"])
    candidates_df = with_counts_df.where(
        (col("draw") / 2.0**64 + 0.5) * col("count")
        < 2 * config.texts_per_language + 100
    )
    ranked_df = candidates_df.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled_rows = (
        ranked_df.where(col("turn") <= config.texts_per_language)
        .orderBy("turn", "draw")
        .take(config.max_texts)
    )
    cumulative_bytes = accumulate(row.size for row in sampled_rows)
    selected_hashes = [
        (row.draw,)
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= config.max_bytes
    ]
    if not selected_hashes:
        return None
    selected_df = broadcast(
        create_summary_df(labelled_df.sparkSession, selected_hashes, "draw long")
    )
    return eligible_df.join(selected_df, "draw", "left_semi").distinct()


class _ExcerptSampler:
    """Samples short word spans from random positions in each language's texts.

    Full documents can be classified from their most frequent subwords alone, so training on them would generalize
    poorly to short texts.
    """

    def __init__(self, texts_by_language: Sequence[Sequence[str]]):
        self.texts = pa.array(
            [text for texts in texts_by_language for text in texts], pa.string()
        )
        self.by_language = RaggedArray(
            np.arange(len(self.texts)),
            np.array([len(texts) for texts in texts_by_language]),
        )
        self._words, self._vocabulary = split_words(self.texts)

    def draw(
        self, num_samples: int, rng: np.random.Generator
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return `num_samples` word lists and their labels, sampling languages uniformly."""
        labels = rng.choice(np.flatnonzero(self.by_language.lengths), num_samples)
        text_indices = self.by_language.offsets[labels] + rng.integers(
            self.by_language.lengths[labels]
        )
        word_counts = self._words.lengths[text_indices]
        lengths = np.minimum(
            np.rint(MAX_EXCERPT_WORDS ** rng.random(num_samples)).astype(np.int64),
            word_counts,
        )
        starts = self._words.offsets[text_indices] + rng.integers(
            word_counts - lengths + 1
        )
        excerpts = RaggedArray(np.arange(lengths.sum()), lengths)
        positions = excerpts.values + (starts - excerpts.offsets[:-1])[excerpts.owners]
        return (
            pa.ListArray.from_arrays(
                excerpts.offsets, self._vocabulary.take(self._words.values[positions])
            ),
            labels,
        )


def _run_sgd(
    sampler: _ExcerptSampler, config: TrainingConfig, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy loss using stochastic gradient descent with linear learning rate decay.

    Embeddings are initialized to zero so that unseen subwords do not favour any language.
    """
    num_languages = len(sampler.by_language.lengths)
    embedding_dim = config.dimensions
    embeddings = np.zeros((config.buckets, embedding_dim), np.float32)
    weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, num_languages)
    ).astype(np.float32)
    for learning_rate in np.linspace(
        config.rate, 0, config.steps, endpoint=False, dtype=np.float32
    ):
        words, labels = sampler.draw(config.batch, rng)
        word_indices, bucket_ids = _hash_subwords(words.flatten(), config.buckets)
        active_buckets, column_indices = np.unique(bucket_ids, return_inverse=True)
        counts = np.zeros((config.batch, len(active_buckets)), np.float32)
        np.add.at(
            counts,
            (words.value_parent_indices().to_numpy()[word_indices], column_indices),
            1,
        )

        hidden = (
            counts
            @ embeddings[active_buckets]
            / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        logit_grads = _softmax(hidden @ weights)
        logit_grads[np.arange(config.batch), labels] -= 1
        # Skip length normalization so that a step moves the mean embedding of long and short excerpts equally.
        embeddings[active_buckets] -= learning_rate * (
            counts.T @ (logit_grads @ weights.T)
        )
        weights -= (
            learning_rate
            / config.batch
            * (hidden.T @ logit_grads)
            / (1 + np.square(hidden).sum(axis=1).mean())
        )
    return embeddings, weights


def _calibrate_temperature(
    model: LanguageModel,
    holdout_texts: Sequence[Sequence[str]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the length-dependent temperature that minimizes log loss on held-out texts and their excerpts."""
    if not any(holdout_texts):
        return model
    sampler = _ExcerptSampler(holdout_texts)
    words, labels = sampler.draw(4 * len(sampler.texts), rng)
    texts = pa.concat_arrays([sampler.texts, pc.binary_join(words, " ")])
    labels = np.concatenate([sampler.by_language.owners, labels])
    logits, subword_counts = map(
        np.concatenate,
        zip(*(model.logits(texts[chunk]) for chunk in iter_chunk_slices(texts))),
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-4
        ).mean()

    grid = product(np.geomspace(1 / 16, 64, 21), np.geomspace(1, 1024, 11))
    return min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=log_loss,
    )


def _hash_subwords(words: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's word index and hash bucket, using only lowercased letters and combining marks."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        str(RaggedArray.from_binary(padded).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    characters = RaggedArray(code_points, pc.utf8_length(padded).to_numpy())
    categories = _get_unicode_categories()[code_points]
    is_word = characters.totals(categories == ord("L")) > 0
    is_valid_char = (
        (categories == ord("L")) | (categories == ord("M")) | (code_points == ord(" "))
    )
    characters = characters.where(is_valid_char & is_word[characters.owners])
    characters = RaggedArray(
        hash_uint64(characters.values.astype(np.uint64)), characters.lengths
    )
    windows = [characters.windows(length) for length in SUBWORD_LENGTHS]
    hashes = np.concatenate([window.values for window in windows])
    return np.concatenate([window.owners for window in windows]), (
        hashes % np.uint64(num_buckets)
    ).view(np.int64)


@lru_cache(1)
def _get_unicode_categories() -> np.ndarray:
    """Return a lookup table from code point to the first letter of its Unicode category."""
    categories = (
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(categories, np.uint8)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

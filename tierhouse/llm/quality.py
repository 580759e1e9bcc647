"""Document quality filters: length and repetition heuristics, plus per-language perplexity bounds.

Perplexity far above a language's typical range indicates gibberish or markup, and far below indicates boilerplate.
A model trained on the corpus itself also learns its common low-quality patterns; one trained on trusted text does not.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, sqrt, try_divide

from tierhouse.llm.documents import pack_columns, unpack_columns, sanitize_text
from tierhouse.llm.kneser_ney import NgramModel, train_ngram_model, with_perplexity
from tierhouse.llm.sequences import (
    RaggedArray,
    is_space,
    hash_uint64,
    fingerprint_words,
)
from tierhouse.llm.tasks import (
    chunked_arrow_udf,
    materialize_to_storage,
    to_struct_array,
)
from tierhouse.operators.joins import join_on
from tierhouse.operators.quantiles import exact_quantiles

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Tukey fence multiplier: the bounds lie this many interquartile ranges of log perplexity below Q1 and above Q3.
    fence: float = 3.0
    # Minimum multiplicative margin, applied even when a language's perplexities barely vary.
    least_margin: float = 1.1
    # Perplexity is noisier below this word count, so the log margin is scaled by sqrt(settled_words / n_words).
    settled_words: int = 100


def evaluate_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    *,
    keep_text: bool = False,
) -> DataFrame:
    """Compute quality metrics and filter flags for each full text in `docs_df` (`doc_id`, `text`, `lang`, ...).

    Returns every row, dropping the text unless `keep_text` is set, with these columns added:
    - `n_words` and `word_chars`: the number of words, split on ASCII whitespace, and of code points in them.
    - `n_symbols` and `n_dup_lines`: the number of `SYMBOLS` characters and of non-blank lines equal to an earlier one.
    - `n_repeat_words`: the number of words covered by a word n-gram that occurs more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `perplexity`: the score under `model`, which by default is trained on all of `docs_df`.
    - `min_perplexity` and `max_perplexity`: bounds computed from all documents in the same language that pass the
      base rules, widened for short texts.
    - `kept`: whether the text passes the base rules and its perplexity is within the bounds.

    Null text is treated as empty, and a null language forms its own group. Rows are not deduplicated. Output
    columns overwrite input columns of the same name.
    """
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_udf = chunked_arrow_udf(
        docs_df.sparkSession,
        partial(text_counts, window=rules.repeat_window),
        counts_schema,
    )
    input_columns = {name: col(name) for name in ("doc_id", "text", "lang")}
    counts_df = pack_columns(
        docs_df,
        without=None if keep_text else "text",
        counts=counts_udf(sanitize_text()),
        **input_columns,
    )
    scored_df = with_perplexity(
        counts_df, model or train_ngram_model(docs_df), keep_text=False
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    fails_base_rules = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    scored_df = materialize_to_storage(
        scored_df.select("row", "lang", "perplexity", "counts.*").withColumn(
            "base_failed", fails_base_rules
        ),
        "text-counts",
    )

    quartiles_df = materialize_to_storage(
        _compute_perplexity_quartiles(scored_df.where(~col("base_failed"))),
        "perplexity-quartiles",
    )
    with_bounds_df = join_on(
        scored_df, quartiles_df, ["lang"], nulls_match=True
    ).withColumns(_perplexity_bounds(rules))
    in_bounds = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    quality_df = with_bounds_df.withColumn("kept", ~col("base_failed") & in_bounds)
    return unpack_columns(
        quality_df,
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def text_counts(texts: pa.Array, window: int) -> pa.StructArray:
    text_bytes = RaggedArray.from_binary(texts)
    words = fingerprint_words(texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bytes.offsets))

    return to_struct_array(
        n_words=words.lengths,
        word_chars=pc.utf8_length(texts).to_numpy()
        - count_matching_bytes(is_space(text_bytes.values)),
        n_symbols=count_matching_bytes(
            np.logical_or.reduce([text_bytes.values == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_ngram_words(words, window),
    )


def _compute_perplexity_quartiles(scored_df: DataFrame) -> DataFrame:
    """Compute the exact `first` and `third` quartiles per `lang` of perplexity rounded to three decimals."""
    rounded_df = scored_df.select("lang", F.round("perplexity", 3).alias("perplexity"))
    return exact_quantiles(
        rounded_df,
        ["lang"],
        "perplexity",
        {"first": Fraction(1, 4), "third": Fraction(3, 4)},
    )


def _perplexity_bounds(rules: QualityRules) -> dict[str, Column]:
    """Build the lower and upper bound columns using Tukey's fences on log perplexity."""
    log_margin = greatest(
        rules.fence * F.log(col("third") / col("first")), lit(log(rules.least_margin))
    )
    short_text_factor = greatest(
        try_divide(lit(rules.settled_words), "n_words"), lit(1.0)
    )
    margin = exp(log_margin * sqrt(short_text_factor))
    return {
        "min_perplexity": col("first") / margin,
        "max_perplexity": col("third") * margin,
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    encoded = line_lists.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    line_ids = encoded.indices.to_numpy()
    lines = RaggedArray(
        hash_uint64(line_ids.astype(np.uint64)),
        pc.list_value_length(line_lists).to_numpy(),
    ).where(has_word[line_ids])
    is_duplicate, _ = lines.repeats()
    return lines.totals(is_duplicate)


def _count_repeated_ngram_words(words: RaggedArray, window: int) -> np.ndarray:
    ngrams = words.windows(window)
    _, is_repeated = ngrams.repeats()
    text_indices, run_starts, run_ends = ngrams.runs(is_repeated, reach=window)
    return np.bincount(
        text_indices, run_ends + window - run_starts, len(words.lengths)
    ).astype(np.int64)

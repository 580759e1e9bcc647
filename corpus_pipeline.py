"""Convert raw documents to training tokens using the `tierhouse.llm` operators.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nullif, when

from tierhouse.llm.bpe import encode_texts, get_tokenizer_path
from tierhouse.llm.documents import pack_columns, unpack_columns
from tierhouse.llm.jaccard import JaccardJoin
from tierhouse.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tierhouse.llm.mixing import mix_sources
from tierhouse.llm.queries import MIX_BUDGET, TOKENIZER, read_table
from tierhouse.llm.substrings import remove_repeated_passages
from tierhouse.session import build_session
from tierhouse.sources.files import escape_glob
from tierhouse.sources.scratch import job_scratch, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, drop the documents it rejects and label the rest.

    Null texts and texts without letters are always dropped. If no document is labelled, only those are dropped.
    """
    predictions_df = identify_languages(
        _select_operator_input(docs), train_language_model(docs)
    )
    accepted_df = predictions_df.where(~col("rejected"))
    return _restore_columns(
        accepted_df, docs, lang=nullif("lang_pred", lit(UNDETERMINED))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are not clustered. Duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents that lose all their words.

    Other documents, including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_passages(_select_operator_input(docs), window=35)
    n_removed = col("n_removed")
    retained_df = deduped_df.where((n_removed == 0) | (n_removed < col("n_words")))
    n_chars = when(n_removed > 0, length("text")).otherwise(col("row.n_chars"))
    return _restore_columns(retained_df, docs, n_chars=n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents in schedule order, weighting each source by the square root of its size in bytes.

    Null is treated as a separate source, and sampling is without replacement.
    """
    schedule = mix_sources(_select_operator_input(docs), budget=MIX_BUDGET)
    return _restore_columns(schedule.where("selected").orderBy("slot", "offset"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids` and token count `n_tokens`. Null text produces no tokens."""
    return encode_texts(docs, get_tokenizer_path(TOKENIZER)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared storage and read back. Its temporary files are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with job_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a corpus of documents into training tokens."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


def _select_operator_input(docs: DataFrame) -> DataFrame:
    """Expose only the columns an operator reads, so its output cannot overwrite any other column."""
    return pack_columns(
        docs,
        without="text",
        doc_id=col("doc_id"),
        source=col("source"),
        text=col("text"),
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of `docs` in their original order, applying any overrides."""
    return unpack_columns(result_df, "text", **overrides).to(docs.schema.toNullable())


if __name__ == "__main__":
    main()

"""Queries that run the text operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tierhouse.llm.bpe import encode_texts, get_tokenizer_path
from tierhouse.llm.chat import rotate_perspectives
from tierhouse.llm.jaccard import JaccardJoin
from tierhouse.llm.language import identify_languages, train_language_model
from tierhouse.llm.mixing import mix_sources
from tierhouse.llm.quality import COUNT_COLUMNS, evaluate_quality
from tierhouse.llm.search import quantize_embedding, top_k_search
from tierhouse.llm.sharding import shard_documents
from tierhouse.llm.substrings import remove_repeated_passages

TOKENIZER = "word_bpe_49k.json"
# Fraction of the corpus included in the mix. The largest sources are downsampled first.
MIX_BUDGET = 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 64).alias("vector")
    )
    return top_k_search(vectors_df.where(col("vec_id") % 20 == 0), vectors_df, k=20)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = encode_texts(
        docs_df, get_tokenizer_path(TOKENIZER), packed=True, decode=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mix that weights each source by the square root of its size in bytes."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(docs_df, budget=MIX_BUDGET).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size and add a checksum of each text."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    sharded_df = shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text", checksum), 40
    )
    sharding_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        sharding_strategy,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter flags."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training data from each participant's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% `held_out` split from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs_df.where(~col("held_out")))
    return identify_languages(docs_df.drop("lang"), model).drop("text")

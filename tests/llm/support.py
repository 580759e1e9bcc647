"""Synthetic documents and helpers for the text operator tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir
from tierhouse.sources.frames import create_summary_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "group",
    "id",
    "cut",
    "spans",
    "found",
    "encoded",
    "counts",
    "copy",
    "node",
    "_place",
    "a.b",
]
SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "no break space\x1cand\x85others\x00too",
    "İstanbul ΟΔΟΣ Straße é é 漢字かな 한국어 🙂👩‍👩‍👧 ٣ ½",
    "12345 !!! ### <a> | $5 & 7% *",
    "same line\nsame line\n\n\n \n \nsame line\r\nother",
    "la " * 200,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(rng: Random, text: str, n_edits: int) -> str:
    """Return `text` with up to `n_edits` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Sequence
) -> DataFrame:
    """Create one document per text, coalesced to three partitions. Ids start at 0 unless set in `overrides`."""
    rows = []
    for i, text in enumerate(texts):
        row = {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": text and len(text) or 0,
        }
        rows.append(
            tuple(
                (row | {name: values[i] for name, values in overrides.items()}).values()
            )
        )
    return create_summary_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    return {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

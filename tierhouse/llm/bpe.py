"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, 2023). Each prefix of a word therefore has a unique last token. An Aho-Corasick
automaton lists the candidates ending at that position, and only one is compatible with the preceding last token.
Backtracking from the end of the word yields its token ids without replaying any merges.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.llm.documents import pack_columns, unpack_columns, sanitize_text
from tierhouse.llm.sequences import RaggedArray, is_space
from tierhouse.llm.tasks import chunked_arrow_udf, to_struct_array

# Cache limits per Python worker, about 80 MB in total.
CACHED_WORDS = 1 << 18
CACHED_PAIRS = 1 << 17
LONGEST_CACHED_WORD = 64

# A supported tokenizer must produce the same tokens for this text whether it is encoded whole or word by word.
_PROBE_TEXT = "One, two.\n\n3 it's  (x) camelCase\té  ... end. \r\n"
# A word-final character is a separate symbol, represented by adding this offset to its code point.
_WORD_END_OFFSET = 0x1000
# Normalization is context-independent for letters below this code point.
_END_OF_LATIN = 0x250


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    special_tokens: bool = True,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, adding the token `ids` and their count `n_tokens`.

    `tokenizer` is the path of a byte-level BPE file from the tokenizers library. The ids match the library's output
    with no extra tokens, truncation or padding. If `special_tokens` is false, special token strings are encoded as
    ordinary text. If `packed` is true, `ids` is a binary value of little-endian unsigned 32-bit integers instead of
    an array. If `decode` is true, the same pass also adds the round-tripped text as `decoded`.

    Null text is treated as empty. Rows are processed independently, without a shuffle. Output columns replace input
    columns of the same name.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        codec = _get_cached_tokenizer(tokenizer_json)
        ids = codec.encode(texts, special_tokens)
        fields = {
            "n_tokens": ids.lengths,
            "ids": ids.to_binary() if packed else ids.to_lists(),
        }
        return (
            to_struct_array(**fields, decoded=codec.decode(ids))
            if decode
            else to_struct_array(**fields)
        )

    types = {"n_tokens": "long", "ids": "binary" if packed else "array<int>"}
    if decode:
        types["decoded"] = "string"
    encode_udf = chunked_arrow_udf(
        docs.sparkSession,
        encode_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in types.items()),
    )
    return unpack_columns(
        pack_columns(docs, encoded=encode_udf(sanitize_text())),
        **{name: col("encoded")[name] for name in types},
    )


def decode_ids(df: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode each row's `ids` (array or packed binary) into a `decoded` column, keeping special tokens.

    Null and unknown ids are skipped, and a null `ids` value decodes to an empty string. If the tokenizer has no
    decoder, tokens are joined with spaces, matching the tokenizers library.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")

    def decode_batch(ids: pa.Array) -> pa.Array:
        if not pa.types.is_list(ids.type):
            return _get_cached_tokenizer(tokenizer_json).decode(
                RaggedArray.from_binary(ids.fill_null(b""), np.dtype("<i4"))
            )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return _get_cached_tokenizer(tokenizer_json).decode(
            RaggedArray(ids.flatten().fill_null(-1).to_numpy(), lengths)
        )

    return unpack_columns(
        pack_columns(
            df,
            decoded=chunked_arrow_udf(df.sparkSession, decode_batch, "string")("ids"),
        ),
        "decoded",
    )


class MergeTable:
    """BPE merge rules, indexed for encoding one word at a time."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str = "",
    ):
        self._marks_ends = bool(end_of_word_suffix)
        id_to_text = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if end_of_word_suffix:
            id_to_text |= {
                vocabulary[text + end_of_word_suffix]: _mark_word_end(text)
                for text in id_to_text.values()
            }
        # Maps each token to the (rank, left, right) of the merge that produces it.
        self._origins = dict.fromkeys(id_to_text, (-1, None, None))
        self._ranks, unresolved_merges = {}, []
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if left not in id_to_text or right not in id_to_text:
                unresolved_merges.append((left, right))
            elif self._stay_apart(left, right):
                self._ranks[left, right], self._origins[token] = rank, (
                    rank,
                    left,
                    right,
                )
                id_to_text[token] = id_to_text[left] + id_to_text[right]
        if any(
            left in id_to_text and right in id_to_text
            for left, right in unresolved_merges
        ):
            raise ValueError(
                "Each merge must come after the merges that make its parts"
            )

        # Lazily populated cache of whether each token can follow a given preceding token.
        self._may_follow = {token: {} for token in id_to_text}
        self._known_pairs = 0
        self._automaton = ahocorasick.Automaton()
        for token, token_text in id_to_text.items():
            self._automaton.add_word(
                token_text, (token, len(token_text), self._may_follow[token])
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        if self._marks_ends:
            word = word[:-1] + _mark_word_end(word[-1])
        last_tokens = []
        back_pointers = []
        resolved_end = -1
        for end, (token, length, compatibility_cache) in self._automaton.iter(word):
            if end == resolved_end:
                continue
            prev_end = end - length
            if prev_end >= 0:
                compatible = compatibility_cache.get(last_tokens[prev_end])
                if not (
                    self._compatible(last_tokens[prev_end], token)
                    if compatible is None
                    else compatible
                ):
                    continue
            last_tokens.append(token)
            back_pointers.append(prev_end)
            resolved_end = end
        ids = []
        while resolved_end >= 0:
            ids.append(last_tokens[resolved_end])
            resolved_end = back_pointers[resolved_end]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        self._known_pairs += 1
        if self._known_pairs % CACHED_PAIRS == 0:
            for cache in self._may_follow.values():
                cache.clear()
        return self._may_follow[right].setdefault(left, self._stay_apart(left, right))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are the BPE encoding of their concatenated text.

        Undoes their merges in reverse rank order, checking for a merge across the boundary that would have been
        applied earlier. On equal ranks, the leftmost merge takes priority.
        """
        ranks = self._ranks
        origins = self._origins
        rank_limit = inf
        while ranks.get((left, right), inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False


class BatchTokenizer:
    """Tokenizer for Arrow string arrays. Only normalization and pre-tokenization are delegated to the tokenizers
    library, because the result depends on its Unicode tables."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not _is_supported(spec):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        preprocessor_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._images = self._latin_images()
        self._latin_word = re.compile(
            f" ?[{''.join(chr(code_point) for code_point in self._images if code_point != ord(' '))}]+"
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cached = {
            True: lru_cache(CACHED_WORDS)(self._with_special_tokens),
            False: lru_cache(CACHED_WORDS)(self._as_ordinary_text),
        }

        self._decodes_bytes = spec["decoder"] is not None
        id_to_text = {
            token: text for text, token in (model["vocab"] | self._special_ids).items()
        }
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_text[token]) if token in id_to_text else None
            for token in range(max(id_to_text) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        probe = " ".join([_PROBE_TEXT, *self._special_ids])
        if self.encode(pa.array([probe])).values.tobytes() != self._with_special_tokens(
            probe
        ):
            raise ValueError("Tokens must not reach across the end of a word")

    def encode(self, texts: pa.Array, special_tokens: bool = True) -> RaggedArray:
        """Return the token ids of `texts`, which must not contain nulls. Each distinct word is encoded once."""
        data = RaggedArray.from_binary(texts)
        starts = _find_word_starts(data)
        words = (
            RaggedArray(data.values, np.diff(starts, append=len(data.values)))
            .to_binary()
            .dictionary_encode()
        )
        cached_encode = self._cached[special_tokens]
        unique_words = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = [
            (
                cached_encode(word)
                if len(word) <= LONGEST_CACHED_WORD
                else cached_encode.__wrapped__(word)
            )
            for word in unique_words
        ]
        ids = RaggedArray.from_binary(
            pa.array(encoded, pa.binary()).take(words.indices), np.intc
        )
        lengths = np.diff(ids.offsets[np.searchsorted(starts, data.offsets)])
        return RaggedArray(ids.values.astype("<i4", copy=False), lengths)

    def decode(self, ids: RaggedArray) -> pa.Array:
        in_vocab = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        ids = ids.where(in_vocab[np.clip(ids.values, -1, len(in_vocab) - 1)])
        tokens = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _with_special_tokens(self, text: str) -> bytes:
        parts = self._special.split(text)
        if len(parts) == 1:
            return self._as_ordinary_text(text)
        ids = [self._as_ordinary_text(parts[0])]
        for i in range(1, len(parts), 2):
            ids += [
                array("i", [self._special_ids[parts[i]]]),
                self._as_ordinary_text(parts[i + 1]),
            ]
        return b"".join(ids)

    def _as_ordinary_text(self, text: str) -> bytes:
        if self._latin_word.fullmatch(text):
            return array(
                "i", self._table.encode(text.translate(self._images))
            ).tobytes()
        return b"".join(
            array("i", self._table.encode(word)) for word in self._words(text)
        )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _latin_images(self) -> dict[int, str]:
        """Build a translation table for Latin letters and a leading space, so most words skip the library call."""
        splits = {
            code_point: self._words(f"a{chr(code_point)}a")
            for code_point in range(_END_OF_LATIN)
            if chr(code_point).isalpha()
        }
        translations = {
            code_point: words[0][1:-1]
            for code_point, words in splits.items()
            if len(words) == 1
        }
        return translations | {ord(" "): self._words(" a")[0][:-1]}


@lru_cache(2)
def _get_cached_tokenizer(tokenizer_json: str) -> BatchTokenizer:
    """Build a tokenizer from its JSON once per Python worker, so its caches are shared across the worker's tasks."""
    return BatchTokenizer(tokenizer_json)


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and "ByteLevel" in json.dumps(spec["pre_tokenizer"])
        and _build_byte_decoder().keys() <= model["vocab"].keys()
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and spec["normalizer"])
            for token in spec["added_tokens"]
        )
    )


def _find_word_starts(texts: RaggedArray) -> np.ndarray:
    """Find offsets no token can span: text starts, whitespace after non-whitespace, and `.` or `,` after a-z."""
    data = texts.values
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # Non-ASCII whitespace has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
    after_non_space = (
        ((lag1 > 0x20) & (lag1 < 0x7F))
        | ((lag2 > 0xC2) & (lag2 < 0xE0))
        | (lag3 == 0xE0)
        | ((lag3 > 0xE3) & (lag3 < 0xF0))
    )
    after_letter = (lag1 >= ord("a")) & (lag1 <= ord("z"))
    is_start = (is_space(data) & after_non_space) | (
        ((data == ord(".")) | (data == ord(","))) & after_letter
    )
    is_start[texts.offsets[:-1][texts.lengths > 0]] = True
    return np.flatnonzero(is_start)


def _mark_word_end(character: str) -> str:
    return chr(ord(character) + _WORD_END_OFFSET)


@lru_cache(1)
def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level token characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = {
        chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
    }
    non_printable = (byte for byte in range(0x100) if chr(byte) not in printable)
    return printable | {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}


def _token_to_bytes(token: str) -> bytes:
    byte_decoder = _build_byte_decoder()
    return (
        bytes(map(byte_decoder.get, token))
        if byte_decoder.keys() >= set(token)
        else token.encode()
    )

"""Byte-level BPE encoding and decoding of text columns using a tokenization automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. No shuffle is required.
"""

import json
import os
from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from stayflow.llm.automaton import MergeRule, TokenAutomaton
from stayflow.llm.columns import sanitize_text
from stayflow.llm.groups import lengths_to_offsets
from stayflow.llm.pretokens import PretokenSplitter

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Size limit for each worker's LRU cache of word encodings, measured in bytes of cached words.
_MAX_CACHE_BYTES = 5 << 20

# Bytes that map to the same code point in a vocabulary file. The others map to U+0100 onwards, in order.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class Encoding(NamedTuple):
    """Concatenated token ids for a batch of texts. Each offset array has an extra entry marking the end."""

    ids: np.ndarray
    text_pretokens: np.ndarray
    pretoken_chars: np.ndarray
    pretoken_ids: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        """The start offset of each text's tokens in ``ids``."""
        return self.pretoken_ids[self.text_pretokens]


class Tokenizer:
    """A byte-level BPE tokenizer built from a parsed JSON config in the ``tokenizers`` package format."""

    def __init__(self, description: Mapping) -> None:
        _validate_tokenizer_config(description)
        vocabulary = description["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        extra_code_points = count(0x100)
        char_to_byte = {
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
            for byte in range(256)
        }
        labels = {
            token: bytes(map(char_to_byte.get, text))
            for text, token in vocabulary.items()
            if text not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        )
        merges = [
            MergeRule(vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]

        self.automaton = TokenAutomaton(labels, merges)
        self.splitter = PretokenSplitter(list(special_tokens))
        self._special = {
            text.encode(): [token] for text, token in special_tokens.items()
        }
        labels |= {token: text.encode() for text, token in special_tokens.items()}
        # The last entry is an empty label used for unknown ids.
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 2)],
            pa.large_binary(),
        )
        self._remembered = pa.record_batch(
            dict.fromkeys(["word", "path"], pa.array([], pa.large_binary()))
        )

    def encode(self, texts: Sequence[str]) -> Encoding:
        """Split the texts into pre-tokens and encode each distinct pre-token with the automaton."""
        boundaries = self.splitter.boundaries(texts)
        words = _split_at_char_offsets(
            "".join(texts).encode(), boundaries
        ).dictionary_encode()
        packed_ids, offsets = _get_buffer_and_offsets(
            self._paths(words.dictionary).take(words.indices)
        )
        # Arrow would otherwise retain hash table memory in every worker, including idle ones.
        pa.default_memory_pool().release_unused()
        ids = np.frombuffer(packed_ids, np.intc)
        text_pretokens = np.searchsorted(
            boundaries, lengths_to_offsets([len(text) for text in texts])
        )
        return Encoding(ids, text_pretokens, boundaries, offsets // ids.itemsize)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        content, offsets = _get_buffer_and_offsets(
            self._labels.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        text_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return [
            str(content[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]

    def _paths(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each word's token ids packed as bytes, and update the LRU cache. ``words`` must be distinct."""
        hit_indices = pc.index_in(self._remembered["word"], value_set=words)
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[hit_indices.drop_null()] = False
        new_encodings = [
            array("i", self._special.get(word) or self.automaton.encode(word)).tobytes()
            for word in words.filter(is_cache_miss).to_numpy(zero_copy_only=False)
        ]
        combined = pa.concat_arrays(
            [
                self._remembered["path"].filter(hit_indices.is_valid()),
                pa.array(new_encodings, words.type),
            ]
        )
        encodings = combined.take(
            np.argsort(
                np.concatenate([hit_indices.drop_null(), np.flatnonzero(is_cache_miss)])
            )
        )

        recent_entries = pa.record_batch({"word": words, "path": encodings})
        cache_entries = pa.concat_batches(
            [recent_entries, self._remembered.filter(hit_indices.is_null())]
        )
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(cache_entries["word"])), _MAX_CACHE_BYTES
        )
        self._remembered = cache_entries[:n_retained]
        return encodings


def load_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Tokenizer]:
    """Compile and broadcast a tokenizer file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return _broadcast_tokenizer(
        spark.sparkContext,
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
    )


def encode(docs: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Null or empty text produces an empty array.

    Special tokens are recognised in the text but never added. All rows and other columns are preserved.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoding = tokenizer.value.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(encoding.text_ids, encoding.ids)

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for each downstream Python UDF.
    return docs.withColumn(
        "token_ids",
        arrow_udf(encode_batch, "array<int>").asNondeterministic()(sanitize_text()),
    )


def count_tokens(docs: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Add ``n_tokens``, the number of tokens ``encode`` produces, without transferring ids out of the Python workers."""

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer.value.encode(texts.to_pylist()).text_ids))

    return docs.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "long")(sanitize_text())
    )


def decode(docs: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    A null list produces an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.decode(id_lists), pa.string())

    return docs.withColumn(
        "decoded",
        arrow_udf(decode_batch, "string")(col("token_ids").try_cast("array<int>")),
    )


@lru_cache(maxsize=4)
def _broadcast_tokenizer(context: SparkContext, path: str) -> Broadcast[Tokenizer]:
    with open(path, encoding="utf-8") as file:
        return context.broadcast(Tokenizer(json.load(file)))


def _validate_tokenizer_config(description: Mapping) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in description["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _split_at_char_offsets(
    content: bytes, char_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split UTF-8 bytes at the given character offsets without copying the content."""
    continuations = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 == 0x80)
    byte_offsets = char_offsets + np.searchsorted(
        continuations - np.arange(len(continuations)), char_offsets, side="right"
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)


def _get_buffer_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return memoryview(data_buffer or b"")[: offsets[-1]], offsets

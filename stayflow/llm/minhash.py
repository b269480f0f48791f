"""Column expressions for word shingle sets and their MinHash signatures.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is stored as a 64-bit hash.
"""

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from stayflow.llm.groups import lengths_to_offsets

_HASH_MULTIPLIER = 0xBF58476D1CE4E5B9
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return a text's sorted, distinct shingle hashes: one if it has too few words, and none if it has no words."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(texts, shingle_words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(shingles) for shingles in sets]),
            np.concatenate(sets).view(np.int64),
        )

    return arrow_udf(compute_shingles, "array<long>")(text)


def sketch(text: Column, shingle_words: int, n_coordinates: int) -> Column:
    """Return a struct of the shingle set's size (``n_shingles``), 128-bit ``fingerprint`` and MinHash ``signature``."""
    # Multiplying by an odd number permutes the 64-bit values.
    multipliers = np.array(
        [xxh3_64_intdigest(str(i)) | 1 for i in range(n_coordinates)], np.uint64
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sizes, fingerprints = [], []
        signatures = np.full(
            (len(texts), n_coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(
            signatures, _iter_shingle_sets(texts, shingle_words)
        ):
            sizes.append(len(shingles))
            fingerprints.append(blake2b(shingles, digest_size=16).digest())
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        offsets = np.arange(len(texts) + 1) * n_coordinates
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": pa.ListArray.from_arrays(
                offsets, signatures.ravel().view(np.int64)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return arrow_udf(
        compute_sketches,
        "struct<n_shingles: long, fingerprint: binary, signature: array<long>>",
    )(text)


def compute_match_threshold(
    n_coordinates: int, similarity: float, miss_probability: float
) -> int:
    """Return the highest match threshold whose false negative rate at ``similarity`` is within ``miss_probability``."""
    cdf = 0.0
    for matches in range(n_coordinates):
        mismatches = n_coordinates - matches
        cdf += (
            math.comb(n_coordinates, matches)
            * similarity**matches
            * (1 - similarity) ** mismatches
        )
        if cdf > miss_probability:
            return max(matches, 1)
    return n_coordinates


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    window_hashes = _hash_windows(word_hashes, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(window_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield _hash_windows(word_hashes[start:end], max(end - start, 1))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
    return (
        hashes[np.asarray(encoded.indices)[is_word]],
        lengths_to_offsets(is_word)[np.asarray(tokens.offsets)],
    )


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(31)
    return hashes

"""DC3 suffix array construction, using difference cover {1, 2} mod 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

# Three lexicographic ranks must fit in one 64-bit sort key.
MAX_SYMBOLS = 3_000_000


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order for a non-empty array of small positive integers."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold {MAX_SYMBOLS} symbols, not {size}")
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    # The last triple among positions 1 mod 3 must include padding, even if it consists entirely of padding.
    mod1 = slice(1, size + (size % 3 == 1), 3)
    mod2 = slice(2, size, 3)
    positions = np.arange(size + 1)
    sample = np.concatenate([positions[mod1], positions[mod2]])
    triples = np.concatenate(
        [pairs[part] * base + text[2:][part] for part in (mod1, mod2)]
    )

    sorted_sample = sample[_sort_sample_suffixes(triples)]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sample) + 1)
    return _merge_nonsample_suffixes(
        sorted_sample[int(size % 3 == 1) :], text[:size], pairs[:size], rank
    )


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Sort sample suffixes by their leading triples, breaking ties by recursing on the sequence of triple ranks."""
    order = np.argsort(triples)
    sorted_triples = triples[order]
    is_new_rank = np.concatenate([[True], sorted_triples[1:] != sorted_triples[:-1]])
    if is_new_rank.all():
        return order
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(is_new_rank)
    return build_suffix_array(triple_ranks)


def _merge_nonsample_suffixes(
    sorted_sample: np.ndarray, text: np.ndarray, pairs: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample suffixes.

    Advancing a non-sample and a sample suffix by one or two symbols puts both at sample positions with known ranks.
    """
    size = len(text)
    mod1_keys = text * (size + 2) + rank[1 : size + 1]
    mod2_keys = pairs * (size + 2) + rank[2 : size + 2]
    nonsample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sorted_sample - sorted_sample // 3 * 3 == 1
    output_idx = np.arange(len(nonsample))
    for keys, sample in (
        (mod1_keys, sorted_sample.compress(is_mod1)),
        (mod2_keys, sorted_sample.compress(~is_mod1)),
    ):
        output_idx += np.searchsorted(keys[sample], keys[nonsample])

    merged = np.empty(size, np.int64)
    is_sample = np.ones(size, bool)
    is_sample[output_idx] = False
    merged[output_idx], merged[np.flatnonzero(is_sample)] = nonsample, sorted_sample
    return merged

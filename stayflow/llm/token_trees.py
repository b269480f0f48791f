"""Incremental token counting that avoids re-encoding a whole document after an edit.

Each document has a segment tree whose leaves are short runs of pre-tokens, and whose nodes store the character and
token counts of their subtrees. An edit is located by descending the character sums. Only the leaves that it overlaps,
or whose boundaries it could shift, are re-encoded, and the new counts are propagated to their ancestors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from stayflow.llm.bpe import Encoding, Tokenizer
from stayflow.llm.columns import (
    left_join_on_computed_key,
    sanitize_text,
    with_struct_fields,
)
from stayflow.llm.groups import flatten_list_column

LEAF_PRETOKENS = 16
# Leaves are split when edits would grow them past this size.
_MAX_LEAF_PRETOKENS = 4 * LEAF_PRETOKENS

_TREE_SCHEMA_FIELDS = "char_sums: array<int>, token_sums: array<int>"


class Edit(NamedTuple):
    """A replacement of the character range ``[start, end)``. Offsets are zero-based and count code points."""

    start: int
    end: int
    replacement: str


@dataclass
class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    char_sums: list[int]
    token_sums: list[int]

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> Self:
        """Build a tree from per-leaf character and token counts."""
        return cls(_build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))

    def spans(self, n_chars: int) -> bool:
        """Return whether the tree is populated and covers exactly ``n_chars`` characters."""
        return (
            len(self.char_sums) == len(self.token_sums) > 1
            and self.char_sums[1] == n_chars
        )

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf node containing the character at ``position``, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> None:
        """Set the counts of leaf nodes ``first`` through ``last`` and recompute their ancestors' sums."""
        for sums, sizes in (
            (self.char_sums, leaf_chars),
            (self.token_sums, leaf_tokens),
        ):
            sums[first : last + 1] = sizes
            low, high = first, last
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def regrown(self, changes: Sequence[tuple[int, int, list[int], list[int]]]) -> Self:
        """Return a rebalanced tree with each leaf range, given in text order, replaced by any number of new leaves."""
        width = len(self.char_sums) // 2
        chars = self.char_sums[:]
        tokens = self.token_sums[:]
        for first, last, leaf_chars, leaf_tokens in reversed(changes):
            chars[first : last + 1], tokens[first : last + 1] = leaf_chars, leaf_tokens
        return self.over(
            [size for size in chars[width:] if size],
            [size for size in tokens[width:] if size],
        )


@dataclass
class _DirtyRegion:
    """A run of adjacent leaf nodes to re-encode, with its original character range and the edits inside it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def build_trees(docs: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Add a segment tree (``char_sums``, ``token_sums``) and ``n_tokens`` for each ``text``, treating null as empty.

    The tree columns are plain arrays that can be stored with the text. All rows and other columns are preserved.
    """

    def build_batch(texts: pa.Array) -> pa.Array:
        encoding = tokenizer.value.encode(texts.to_pylist())
        trees = [
            SegmentTree.over(*_build_leaves(encoding, *span))
            for span in pairwise(encoding.text_pretokens.tolist())
        ]
        return pa.record_batch(_trees_to_columns(trees)).to_struct_array()

    tree_struct = arrow_udf(build_batch, f"struct<{_TREE_SCHEMA_FIELDS}>")(
        sanitize_text()
    )
    return _with_token_count(
        with_struct_fields(docs, tree_struct, ["char_sums", "token_sums"])
    )


def attach_edits(trees_df: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each document's ``edits`` array from a log of ``doc_id``, ``start``, ``end`` and ``replacement``."""
    edits = edit_log.groupBy("doc_id").agg(
        collect_list(struct(*Edit._fields)).alias("edits")
    )
    return left_join_on_computed_key(trees_df, edits, {"doc_id": col("doc_id")})


def apply_edits(trees_df: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Apply the ``edits`` array column: update ``text``, its tree and ``n_tokens``, and add ``n_encoded_chars``.

    All of a row's edits refer to its original text and are applied sorted by start, end and replacement. Offsets are
    clamped to the text and to the end of the previous edit, so a duplicate edit inserts its replacement again. An edit
    with a null start is skipped, a null end inserts, and a null replacement deletes. A null array is a no-op. If a
    row's tree is null or does not match its text length, the text is fully encoded and the tree is rebuilt. The result
    can be edited again.
    """

    def edit_batch(
        texts: pa.Array, char_sums: pa.Array, token_sums: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        old_texts = texts.to_pylist()
        trees = [
            SegmentTree(*sums)
            for sums in zip(_iter_lists(char_sums), _iter_lists(token_sums))
        ]
        edits = [
            _sort_and_validate_edits(raw_edits or (), len(text))
            for raw_edits, text in zip(edit_lists.to_pylist(), old_texts)
        ]
        new_texts = [
            _apply_text_edits(text, 0, len(text), doc_edits)
            for text, doc_edits in zip(old_texts, edits)
        ]
        for row, text in enumerate(new_texts):
            if not trees[row].spans(len(old_texts[row])):
                trees[row], old_texts[row], edits[row] = (
                    SegmentTree.over([0], [0]),
                    "",
                    [Edit(0, 0, text)],
                )
        n_encoded = _update_trees(trees, old_texts, edits, tokenizer.value)
        columns = {
            "text": pa.array(new_texts, pa.string()),
            **_trees_to_columns(trees),
            "n_encoded_chars": n_encoded,
        }
        return pa.record_batch(columns).to_struct_array()

    edit_udf = arrow_udf(
        edit_batch,
        f"struct<text: string, {_TREE_SCHEMA_FIELDS}, n_encoded_chars: long>",
    )
    result_struct = edit_udf(sanitize_text(), "char_sums", "token_sums", "edits")
    updated = with_struct_fields(
        trees_df, result_struct, ["text", "char_sums", "token_sums", "n_encoded_chars"]
    )
    return _with_token_count(updated.drop("edits"))


def _update_trees(
    trees: list[SegmentTree],
    texts: Sequence[str],
    edits: Sequence[Sequence[Edit]],
    tokenizer: Tokenizer,
) -> np.ndarray:
    """Encode all dirty regions in one call, update ``trees`` in place, and return characters encoded per document."""
    context = tokenizer.splitter.context
    regions = [
        _find_dirty_regions(tree, doc_edits, context)
        for tree, doc_edits in zip(trees, edits)
    ]
    # Include lookahead, because the end of a region's last pre-token depends on the characters that follow it.
    chunks = [
        (
            _apply_text_edits(text, region.start, region.end, region.edits),
            text[region.end : region.end + context],
        )
        for text, doc_regions in zip(texts, regions)
        for region in doc_regions
    ]
    encoding = tokenizer.encode([chunk + lookahead for chunk, lookahead in chunks])
    starts = encoding.text_pretokens[:-1]
    lengths = np.array([len(chunk) for chunk, _ in chunks], np.int64)
    ends = np.searchsorted(
        encoding.pretoken_chars, encoding.pretoken_chars[starts] + lengths
    )
    encoded_spans = zip(
        starts.tolist(),
        ends.tolist(),
        np.diff(encoding.pretoken_chars[encoding.text_pretokens]),
    )

    n_encoded = np.zeros(len(trees), np.int64)
    for row, doc_regions in enumerate(regions):
        pending_splits = []
        for region, (first, end, n_chars) in zip(doc_regions, encoded_spans):
            n_encoded[row] += n_chars
            n_leaves = region.last - region.first + 1
            if end - first <= n_leaves * _MAX_LEAF_PRETOKENS:
                trees[row].replace(
                    region.first,
                    region.last,
                    *_build_leaves(encoding, first, end, n_leaves),
                )
            else:
                pending_splits.append(
                    (region.first, region.last, *_build_leaves(encoding, first, end))
                )
        if pending_splits:
            trees[row] = trees[row].regrown(pending_splits)
    return n_encoded


def _sort_and_validate_edits(
    raw_edits: Sequence[dict | None], text_length: int
) -> list[Edit]:
    parsed = (
        Edit(e["start"], e["end"] or 0, e["replacement"] or "")
        for e in raw_edits
        if e and e["start"] is not None
    )
    edits, cursor = [], 0
    for edit in sorted(parsed):
        start = min(max(edit.start, cursor), text_length)
        cursor = min(max(edit.end, start), text_length)
        edits.append(Edit(start, cursor, edit.replacement))
    return edits


def _find_dirty_regions(
    tree: SegmentTree, edits: Sequence[Edit], context: int
) -> list[_DirtyRegion]:
    """Find the runs of leaves within ``context`` characters of an edit. No edit can shift their outer boundaries."""
    last_char = tree.char_sums[1] - 1
    regions: list[_DirtyRegion] = []
    for edit in edits:
        first, start = tree.locate(max(edit.start - context, 0))
        if not regions or first > regions[-1].last:
            regions.append(_DirtyRegion(first, start))
        region = regions[-1]
        region.last, last_start = tree.locate(
            max(min(edit.end + context, last_char), 0)
        )
        region.end = last_start + tree.char_sums[region.last]
        region.edits.append(edit)
    return regions


def _apply_text_edits(text: str, start: int, end: int, edits: Sequence[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _build_leaves(
    encoding: Encoding, first: int, end: int, n_leaves: int | None = None
) -> tuple[list[int], list[int]]:
    """Split pre-tokens ``[first, end)`` evenly into leaves and return their character and token counts."""
    n_leaves = n_leaves or (end - first) // LEAF_PRETOKENS + 1
    boundaries = first + np.arange(n_leaves + 1) * (end - first) // n_leaves
    chars = encoding.pretoken_chars[boundaries]
    tokens = encoding.pretoken_ids[boundaries]
    return (chars[1:] - chars[:-1]).tolist(), (tokens[1:] - tokens[:-1]).tolist()


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    values, offsets = flatten_list_column(column)
    return (values[start:end].tolist() for start, end in pairwise(offsets))


def _trees_to_columns(trees: Sequence[SegmentTree]) -> dict[str, pa.Array]:
    sums_type = pa.list_(pa.int32())
    return {
        "char_sums": pa.array([tree.char_sums for tree in trees], sums_type),
        "token_sums": pa.array([tree.token_sums for tree in trees], sums_type),
    }


def _with_token_count(trees_df: DataFrame) -> DataFrame:
    return trees_df.withColumn("n_tokens", col("token_sums")[1].cast("long"))

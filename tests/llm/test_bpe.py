import os
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayflow.llm import bpe, queries
from stayflow.llm.automaton import MergeRule, TokenAutomaton
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text, read_table_rows

TRICKY_PIECES = [
    *(" ", "  ", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", "\0", "́", "࢏"),
    *"' 's 're 'll r e l S the aaa 0 123 ½ ! ... é 中文 🙂 <|endoftext|> <| |>".split(),
]
tricky_texts = st.lists(st.sampled_from(TRICKY_PIECES), max_size=14).map("".join)


def apply_merges_in_order(word: bytes, merges: list[MergeRule]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), max_size=14),
    st.text("ab", max_size=40),
)
@settings(max_examples=300, deadline=None)
def test_automaton_matches_reference_bpe(index_pairs, word):
    vocab = {byte: bytes([byte]) for byte in range(256)}
    token_ids, merges = list(b"ab"), []
    for left, right in (
        (token_ids[a % len(token_ids)], token_ids[b % len(token_ids)])
        for a, b in index_pairs
    ):
        if vocab[left] + vocab[right] not in vocab.values():
            merges.append(MergeRule(left, right, len(vocab)))
            token_ids.append(len(vocab))
            vocab[len(vocab)] = vocab[left] + vocab[right]
    automaton = TokenAutomaton(vocab, merges)

    assert automaton.encode(word.encode()) == apply_merges_in_order(
        word.encode(), merges
    )
    reachable = [
        token
        for token in token_ids
        if apply_merges_in_order(vocab[token], merges) == [token]
    ]
    for first, second in product(reachable, repeat=2):
        is_valid_pair = apply_merges_in_order(vocab[first] + vocab[second], merges) == [
            first,
            second,
        ]
        assert automaton.has_arc(first, second) == is_valid_pair


@given(st.lists(tricky_texts | st.text(max_size=30), max_size=6))
@settings(max_examples=1000, deadline=None)
def test_batch_encoding_matches_tokenizers_library(tokenizer, library_tokenizer, texts):
    encoding = tokenizer.value.encode(texts)
    encoded = [
        encoding.ids[start:end].tolist() for start, end in pairwise(encoding.text_ids)
    ]
    assert encoded == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encode_decode_round_trip_handles_edge_cases(
    spark, tokenizer, library_tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 200_001),
        (5, generate_text(1, 200_000)),
    ]
    encoded_df = bpe.count_tokens(
        bpe.encode(documents(spark, rows), tokenizer), tokenizer
    )
    result_df = bpe.decode(encoded_df, tokenizer).select(
        "doc_id", "decoded", "token_ids", "n_tokens", "`odd.name here`"
    )
    expected = [
        (doc_id, text or "", library_tokenizer.encode(text or "").ids)
        for doc_id, text in rows
    ]
    assert_same_rows(
        rows_of(result_df), [(*row, len(row[2]), "extra") for row in expected]
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("🙂").ids[:1]
    id_lists = [None, [], [64, None, -1, 999_999, 65], partial_char_ids, [50256]]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<long>"),
        tokenizer,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        "�",
        "<|endoftext|>",
    ]


def test_load_tokenizer_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_match_reference_on_full_table(
    spark, medium_dir, library_tokenizer
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(rows_of(queries.token_digests(spark, medium_dir)), expected)

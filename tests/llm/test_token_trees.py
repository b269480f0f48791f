import random

from stayflow.llm.token_trees import apply_edits, attach_edits, build_trees
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text
from tests.llm.test_bpe import TRICKY_PIECES

EDIT_LOG_SCHEMA = "doc_id long, start long, end long, replacement string"


def apply_edit_log(spark, trees, edit_log, tokenizer):
    return materialize(
        apply_edits(
            attach_edits(trees, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA)),
            tokenizer,
        )
    )


def test_incremental_token_counts_match_full_encoding(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)

    def generate_random_text(max_pieces: int) -> str:
        return "".join(rng.choices(TRICKY_PIECES, k=rng.randint(0, max_pieces)))

    texts = {doc_id: generate_random_text(300) for doc_id in range(400)}
    trees = build_trees(documents(spark, texts.items()), tokenizer)
    for _ in range(4):
        edit_log = []
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.sample(range(len(text) + 1), min(rng.randint(0, 9), len(text) + 1))
            )
            for start, max_end in reversed(
                list(zip(offsets, [*offsets[1:], len(text)]))
            ):
                end = min(start + rng.choice([0, 1, 2, 150]), max_end)
                replacement = generate_random_text(rng.choice([1, 1, 3, 250]))
                edit_log.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees = apply_edit_log(spark, trees, edit_log, tokenizer)

        for row in trees.collect():
            assert row.text == texts[row.doc_id]
            assert (row.char_sums[1], row.n_tokens) == (
                len(row.text),
                len(library_tokenizer.encode(row.text)),
            )
            for sums in (row.char_sums, row.token_sums):
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, tokenizer, library_tokenizer
):
    text = generate_text(1, 200_000)
    trees = build_trees(documents(spark, [(1, text)]), tokenizer)
    (row,) = apply_edit_log(
        spark, trees, [(1, 500_000, 500_003, "new words")], tokenizer
    ).collect()
    assert row.n_tokens == len(
        library_tokenizer.encode(text[:500_000] + "new words" + text[500_003:])
    )
    assert 0 < row.n_encoded_chars < 400


def test_handles_edge_case_rows_and_edits(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "one two")] * 2,
        (None, "no id"),
        (4, "abcdef"),
        (5, "gone"),
        (6, "same"),
    ]
    edit_log = [
        (1, 0, 9, "filled in"),
        (3, -5, 3, "1"),
        (3, 99, None, "!"),
        (4, 1, 4, "X"),
        (4, 2, 5, "Y"),
        (5, 0, 4, None),
        (6, None, 2, "skipped"),
        (None, 0, 1, "nobody's"),
    ]
    edited_df = apply_edit_log(
        spark, build_trees(documents(spark, rows), tokenizer), edit_log, tokenizer
    )
    texts = ["filled in", "", "1 two!", "1 two!", "no id", "aXYf", "", "same"]
    expected = [
        (doc_id, text, len(library_tokenizer.encode(text)))
        for (doc_id, _), text in zip(rows, texts)
    ]
    assert_same_rows(rows_of(edited_df.select("doc_id", "text", "n_tokens")), expected)
    assert apply_edit_log(
        spark, build_trees(documents(spark, []), tokenizer), edit_log, tokenizer
    ).isEmpty()


def test_rebuilds_missing_or_stale_trees(spark, tokenizer, library_tokenizer):
    text = generate_text(1, 500)
    rows = [
        (1, text, None, None),
        (2, text, [0, 3], [0, 1]),
        (3, text, [0, len(text)], None),
        (4, None, None, None),
    ]
    trees = spark.createDataFrame(
        rows, "doc_id long, text string, char_sums array<int>, token_sums array<int>"
    )
    for _ in range(2):
        trees = apply_edit_log(spark, trees, [(1, 0, 0, "So ")], tokenizer)
    texts = {1: f"So So {text}", 2: text, 3: text, 4: ""}
    expected = [
        (doc_id, doc_text, len(library_tokenizer.encode(doc_text)))
        for doc_id, doc_text in texts.items()
    ]
    assert_same_rows(rows_of(trees.select("doc_id", "text", "n_tokens")), expected)
    assert max(row.n_encoded_chars for row in trees.collect()) < 400

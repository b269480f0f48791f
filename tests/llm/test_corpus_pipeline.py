import corpus_pipeline
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text, words


def test_each_stage_transforms_previous_stage_output(spark, library_tokenizer):
    def generate_line(seed: int) -> str:
        return generate_text(seed, 240).replace("\n", " ")

    footer = "Read all our other stories too."
    passage = " ".join(words(999, 60))
    texts = {doc_id: generate_text(doc_id) for doc_id in range(40)} | {
        50: f"{generate_text(50)}\n{footer}",
        51: f"{generate_text(51)}\n{footer}",
        60: generate_line(60),
        61: f"{generate_line(60)} The end.",
        70: f"{generate_line(70)}({passage})",
        71: f"{generate_line(71)}[{passage}]",
        80: generate_text(0),
        90: generate_text(90, 50_000),
        None: generate_text(91),
    }
    low_quality_rows = [
        (100, None),
        (101, ""),
        (102, generate_text(102).replace(" ", "### ")),
        (103, "again and " * 50),
    ]
    docs_df = documents(
        spark, [*texts.items(), (1, texts[1], None, None), *low_quality_rows]
    )
    duplicate_rows = [(1, texts[1])]
    after_line_dedup = texts | {51: generate_text(51), 80: ""}
    after_near_dedup = {
        doc_id: text for doc_id, text in after_line_dedup.items() if doc_id != 61
    }
    after_substring_dedup = after_near_dedup | {71: f"{generate_line(71)}[]"}
    expected_by_stage = [
        [*texts.items(), *duplicate_rows],
        [*after_line_dedup.items(), *duplicate_rows],
        after_near_dedup.items(),
        after_substring_dedup.items(),
    ]

    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert_same_rows(
            rows_of(docs_df.drop("lang", "source")),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )
    token_counts_df = (
        packing_stage(spark, docs_df, "").groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_tokenizer.encode(text))
        for doc_id, text in after_substring_dedup.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

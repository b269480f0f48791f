"""Text statistics computed with native Spark expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayflow.llm.columns import let

WINDOW_WORDS = 5

_SPACE = r"\x20\x09-\x0D"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts (as longs) over the entire ``text``, which must not be null.

    Fields:
        n_words: Number of words.
        word_chars: Number of code points in words.
        n_symbols: Number of characters from ``#*$%&|<>``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words in a 5-gram that occurs at least twice, including its first occurrence.
        n_capitals: Number of uppercase letters.
        n_marks: Number of Unicode punctuation and symbol characters.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        # Strip lowercase ASCII letters and whitespace once, so that the character counts scan a much shorter string.
        stripped_text = regexp_replace(text, rf"[a-z{_SPACE}]+", "")
        return let(
            stripped_text,
            lambda stripped: struct(
                size(words).cast("long").alias("n_words"),
                length(array_join(words, "")).cast("long").alias("word_chars"),
                _count_characters(stripped, "#*$%&|<>").alias("n_symbols"),
                let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
                let(_build_word_windows(words), _count_repeated_words).alias(
                    "n_repeat_words"
                ),
                _count_characters(stripped, r"\p{Lu}").alias("n_capitals"),
                _count_characters(stripped, r"\p{P}\p{S}").alias("n_marks"),
            ),
        )

    return let(array_remove(split(text, f"[{_SPACE}]"), ""), compute_counts)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _build_word_windows(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return when(size(words) >= WINDOW_WORDS, windows).otherwise(array())


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal windows adjacent. Most texts have no duplicates, so a cheaper hash set check runs first.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def equals_neighbour(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                get(sorted_entries, i - 1).words, get(sorted_entries, i + 1).words
            )

        return sort_array(F.filter(sorted_entries, equals_neighbour).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("words"), start.alias("start")),
    )
    return when(
        _count_duplicates(windows) > 0,
        let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)

"""Small corpora for the tests. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

_SYLLABLES = "ka lo mi ne su ra ti vo pe da gu an el or é ün".split()

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"kept n_tokens N_Lines n_words text_hash digest component component_id start content repeated_spans".split(),
    *"dropped_lines token_ids signature host path rule verdict shape page cell point bucket identity".split(),
    *("_row", "_salt", "odd.name here"),
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random text with twelve words per sentence and three sentences per line."""
    word_list = words(seed, n_words)
    sentences = [
        " ".join(word_list[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, adding ``CONFLICTING_COLUMNS``."""
    rows_with_defaults = [(*row, "en", "web")[:4] for row in rows]
    table = spark.createDataFrame(
        rows_with_defaults, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(
        table.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex in ``edges`` to the smallest vertex in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(endpoint, {endpoint}) for endpoint in (src, dst)),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {vertex: min(component) for vertex, component in components.items()}

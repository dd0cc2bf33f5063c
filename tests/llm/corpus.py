"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "digest docs listed node shard slot score kept language spans words size count row _salt a.b".split()

FUNCTION_WORDS = {
    "en": "the of and to in is it that",
    "de": "der die und zu im ist es das",
    "fr": "le la de et un à",
}
SYLLABLES = {
    "en": "th ing er ly wh ea st on",
    "de": "sch ung ein keit pf tz ü ge",
    "fr": "eau oi é ç qu aux ment è",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "a",
    "don't  they'll 's ''re\n\n  it'S 12,5  x　y  ",
    "Ünï é ́ ΟΔΟΣ İ K ß 日本語のテキスト \U0001f37a\U0001f37a \x00\x1c\x85 \U000323af",
    "one  <|endoftext|> two<|endoftext|><|endoftext|>'s <|startoftext|> <|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa =========== 000000000",
]


def generate_text(seed: int, num_words: int = 120, language: str = "en") -> str:
    """Generate synthetic text that resembles ``language``. Each seed gives a different text."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[language].split()
    syllables = SYLLABLES[language].split()
    words = (
        (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        for _ in range(num_words)
    )
    return " ".join(words) + "."


def replace_words(text: str, positions: Sequence[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with ``<prefix><position>``."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Sequence[Sequence], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding the ``CONFLICTING_COLUMN_NAMES`` columns."""
    padded = [(*row, None, None) for row in rows]
    columns = {
        name: pa.array([row[i] for row in padded], dtype)
        for i, (name, dtype) in enumerate(COLUMNS.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(partitions)


def edge_case_rows(long_text_words: int = 120_000) -> list[tuple]:
    """Return rows with null, empty, unusual and very long texts, a duplicate row, a reused id, and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]))
    return [
        *rows,
        (20, generate_text(1)),
        (20, generate_text(1)),
        (21, generate_text(2)),
        (21, generate_text(3)),
        (None, generate_text(4)),
    ]


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_documents(docs: DataFrame, data_dir: Path) -> str:
    """Write ``docs`` as the ``documents`` table in ``data_dir`` and return the directory path."""
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

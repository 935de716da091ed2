"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.frames import create_literal_df

Document = tuple[int | None, str | None]

# Column names that operators use internally and that may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key",
    "count",
    "spans",
    "start",
    "node",
    "row",
    "score",
    "words",
    "shared",
)

SYLLABLES = {
    "aa": ("th", "er", "ing", "an", "wh", "ed", "ly"),
    "bb": ("sch", "ü", "ein", "ung", "tz", "keit", "ß"),
    "cc": ("eau", "é", "oi", "que", "ç", "eux", "è"),
}


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with one to four syllables per word."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1, "bb")
    return " ".join(words)


def generate_edge_case_documents(seed: int = 0) -> list[Document]:
    """Generate documents that cover edge cases.

    Includes exact and near duplicates, shared passages, repetitive and long texts, nulls and
    duplicate IDs.
    """
    rng = random.Random(seed)
    texts: list[str | None] = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    passage = prose(rng, 90)
    frequent_text = prose(rng, 120)
    texts += [f"{prose(rng, n)}\n{passage}\t{prose(rng, 40 - n)}" for n in range(40)]
    texts += [frequent_text] * 15 + [
        replace_random_words(rng, frequent_text, n % 5) for n in range(40)
    ]
    texts += [
        frequent_text.upper(),
        frequent_text.replace(" ", " \r\n"),
        f"{passage} x {passage}",
    ]
    texts += ["echo " * 700, "ping pong " * 90, "é" * 450, "a\0" * 300, "z" * 5000]
    texts += [
        long_text := prose(rng, 6000),
        replace_random_words(rng, long_text, 25),
        long_text[7000:19000],
    ]
    texts += [None, None, "", " \n\t", "one", "One", "one two", "中文 😀 " * 70]
    rng.shuffle(texts)
    rows: list[Document] = list(enumerate(texts, 10))
    duplicate_text = prose(rng, 100)
    return [
        *rows,
        (5, duplicate_text),
        (5, duplicate_text),
        (6, prose(rng, 50)),
        (6, None),
        (None, prose(rng, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_table(
    data_dir: Path, name: str, rows: Sequence[tuple], **column_types: str
) -> str:
    """Write rows to a Parquet table with the given column types and return the directory."""
    schema = pa.schema(column_types.items())
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

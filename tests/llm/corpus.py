"""Synthetic test documents covering the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df, physical_plan

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string"

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = "row results doc found group draw slice place _salt words lines spans bounds a.b".split()


def random_text(rng: random.Random, word_count: int, alphabet: str = "aeinorst") -> str:
    """Generate space-separated random words from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(word_count)
    )


def edge_case_texts(long_word_count: int = 40_000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(11)
    passage = "\n".join(random_text(rng, 12, "aeßéñ語😀") for _ in range(5))
    long_text = "\n".join(random_text(rng, 20) for _ in range(long_word_count // 20))
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r\n"),
        (-2, passage),
        (-2, passage),
        (-2, f"{passage}\nthe same id with another text"),
        (None, passage),
        (None, random_text(rng, 40)),
        (None, None),
        (9001, f"{long_text}\n{passage}\n{long_text[:5000]}"),
        (9002, "one"),
        (9003, "One word only\x1c\x00!"),
    ]


def with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str, *extra_names: str
) -> DataFrame:
    """Build a DataFrame with extra columns that have collision-prone names and an unorderable type."""
    map_column = create_map(lit("k"), lit("v"))
    return make_df(spark, rows, schema).select(
        "*", *(map_column.alias(n) for n in (*CONFLICTING_COLUMNS, *extra_names))
    )


def precedence(row: tuple) -> tuple:
    """Return a document's sort key: its ID (nulls last), then the signed hash of its text."""
    digest = xxhash.xxh64_digest((row[1] or "").encode(), 42)
    return row[0] is None, row[0], int.from_bytes(digest, "big", signed=True)


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in a text."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def whitespace_tokens(text: str | None) -> list[str]:
    """Tokenize a text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_tokens(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample data table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def runs_python(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))

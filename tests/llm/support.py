"""Synthetic documents and shared test helpers."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "identity",
    "document",
    "size",
    "shard",
    "row_id",
    "kept",
    "score",
    "host",
    "lane",
    "a.b",
)


def generate_text(seed: int, n_words: int, prefix: str = "w") -> str:
    """Generate lines of random words and stop words. Texts with different seeds share almost no word 4-grams."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = prefix + "".join(rng.choices("abcdefgh", k=4))
        return (
            rng.choice(("the", "of", "and")) if position % 3 == 0 else random_word
        ) + ("\n" if position % 17 == 16 else " ")

    return "".join(map(generate_word, range(n_words))).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, blank, very long and Unicode texts, and duplicate rows and IDs."""
    return [
        document(-1, None, None, None),
        document(-2, ""),
        document(-3, " \t\r\n\v\f"),
        document(-4, generate_text(-4, 30_000)),
        document(-5, "x" * 20_000),
        document(-6, "Ünï 😀 çödé İ ΟΔΟΣ é <|endoftext|> it's\0"),
        document(None, generate_text(901, 40)),
        document(None, None),
        *[document(-7, generate_text(902, 40))] * 3,
        document(-7, generate_text(903, 40)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)

"""Synthetic texts, tables and helpers for the text operator tests. None of the data is real."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skywake.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\u00a0b\u2003c \x1c d",
    "😀 𝒳 é\n\nÉ\r\n😀 𝒳 é\r\n",
]
# Column names that the operators use internally, plus some that are awkward to reference.
CONFLICTING_COLUMNS = (
    "_work0 _rank _salt row key hash words line line_no frame count col rate copies first weight "
    "size lane pivot item task component_id toxic given a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + n_deleted] = generate_text(rng, n_inserted).split()
    return " ".join(tokens)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema)).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with duplicate and null IDs, null and empty text, and conflicting columns.

    ``text`` appears twice with ID 1 and once with a null ID. ID 1 also has a whitespace-only row.
    """
    rows = [(1, text), (1, text), (1, " "), (None, text), (2, None), (3, "")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(table(spark, rows, schema))


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_sample_texts(folder: str) -> dict[int, str | None]:
    columns = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id``, which must be unique, to one column's value or a tuple of several."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Corpus table schemas and readers, plus DataFrame helpers shared by the operators."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, struct, to_json

from skywake.operators.ranking import first_per_group
from skywake.sources.folders import Folder
from skywake.sources.tables import table_path
from skywake.sources.workspace import settled

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(corpus_dir, name))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read all documents, repartitioning a table of a few small files so that every core is used."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(corpus_dir, "documents")).size()
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return (
        docs.repartition(cores, "doc_id")
        if is_small and len(docs.inputFiles()) < cores
        else docs
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on an id column, for operators that compare rows with each other.

    Rows with a null id are dropped, since results could not reference them. Among duplicates, the
    row whose text sorts last is kept. If ids are already unique, only that column is read and shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    order = [desc_nulls_last("row.text"), to_json("row")]
    return settled(first_per_group(packed, [key], order).select("row.*"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus is not broadcast while small."""
    return df.hint("merge")


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns of the same name."""
    name = make_temp_column_name(df)
    with_struct = df.withColumn(name, struct_column)
    return (
        with_struct.drop(*with_struct.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )

"""Convert raw documents into training-ready shards of token ids.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory.
All but the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.skywake.token_folder=/data/tokens corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skywake.llm.corpus import read_corpus_table, read_documents, make_temp_column_name
from skywake.llm.decontamination import decontaminate
from skywake.llm.jaccard_join import deduplicate_by_similarity
from skywake.llm.lexicon_training import fit_lexicon
from skywake.llm.mixing import MIX_SORT_COLUMNS, mix_sources, with_shuffle_keys
from skywake.llm.partenum import JaccardSimilarity
from skywake.llm.queries import END_OF_DOCUMENT_ID, read_training_labels
from skywake.llm.token_shards import write_token_shards
from skywake.llm.toxicity import drop_toxic
from skywake.session import SETTING_PREFIX, build_session
from skywake.sources.workspace import new_run_folder, settled

# Config key for the shard output directory. Defaults to a new one under ``spark.checkpoint.dir``.
TOKEN_FOLDER_SETTING = SETTING_PREFIX + "token_folder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the training labels and drop documents scoring 0.5 or higher.

    Rows are scored independently. Null and empty texts are kept, as are non-toxic rows with
    duplicate or null ids.
    """
    return drop_toxic(docs, fit_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each group's lowest id.

    Null texts and texts with no words are kept. Rows with null ids are dropped, and duplicate ids
    resolve to the row whose text sorts last. The next two stages handle ids the same way.
    """
    return deduplicate_by_similarity(
        docs, JaccardSimilarity(shingle_words=5, percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to weight each source by the square root of its size.

    Copies retain the original document id. A null source is treated as a separate source, and
    null texts are also sampled.
    """
    reserved_columns = ["copy_no", "shuffle_key"]
    renamed_df = docs.withColumnsRenamed(
        {name: f"{make_temp_column_name(docs)}_{name}" for name in reserved_columns}
    )
    return mix_sources(renamed_df).drop(*reserved_columns).toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy, write the shards in shuffled mix order, and read them back.

    Returns each copy's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, plus the shard
    ``folder``. A null text yields only the end-of-document token. Rows with null ids are dropped.
    """
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_run_folder(
        spark, "tokens"
    )
    shards = write_token_shards(
        with_shuffle_keys(docs), output_dir, END_OF_DOCUMENT_ID, order=MIX_SORT_COLUMNS
    )
    return shards.checksums().withColumn("folder", lit(output_dir))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on the tables given on the command line and print an output summary."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    tables_dir = parser.parse_args().tables
    aggregates = count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    result_df = run(build_session("corpus pipeline"), tables_dir)
    result_df.groupBy("folder").agg(*aggregates).show(truncate=False)


if __name__ == "__main__":
    main()

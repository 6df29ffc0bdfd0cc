"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py --input corpus/ --output prepared/

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back, so losing an
executor recomputes at most part of one stage, and an interrupted run resumes after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import line_dedup, near_dedup, packing, personal_data, toxicity
from marquee.llm.corpus import read_corpus_table, vocabulary_path
from marquee.llm.queries import TOKENIZER_FILE
from marquee.plans.workspace import freeing_shuffles, resolve_output_folder
from marquee.session import get_session
from marquee.sources.attempts import find_latest_committed_attempt, new_attempt


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``data_dir``."""
    examples, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(examples, labels))


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in too many documents from the same source."""
    return line_dedup.remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal identifiers, including obfuscated ones, with placeholders."""
    return personal_data.redact_identifiers(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return packing.pack_documents(docs, vocabulary_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed chunks with their token ids.

    Each stage writes to its own folder in ``output_dir``. Stages with committed output are skipped, so new input
    needs a new output folder. Null and empty texts are duplicates of each other, as are repeated rows; one per group
    is kept. Other columns pass through all stages except the last. Empty input produces no rows.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not find_latest_committed_attempt(spark, f"{output_root}/{name}"):
            with freeing_shuffles(spark), new_attempt(
                spark, f"{output_root}/{name}"
            ) as attempt_dir:
                stage(spark, docs, data_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(
            find_latest_committed_attempt(spark, f"{output_root}/{name}")
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.input, arguments.output)

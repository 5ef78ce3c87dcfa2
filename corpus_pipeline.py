"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
but the last preserve their input columns, whatever their names. See each stage's operator for how
it handles null, empty or very long texts, duplicate rows and empty tables. Both quality filters are
trained on the unfiltered labelled documents in `data_dir`, which include the low-quality examples.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill.llm.near_duplicates import drop_near_duplicates
from advertmill.llm.personal_data import mask_personal_data
from advertmill.llm.quality_classifier import score_quality
from advertmill.llm.quality_rules import apply_quality_rules
from advertmill.llm.queries import (
    train_log_ratios,
    train_quality_classifier,
    pack_texts,
    read_table,
)
from advertmill.operators.sizing import repartition_if_small
from advertmill.scratch import new_scratch_path
from advertmill.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or dissimilar to trusted text."""
    weights = train_log_ratios(spark, data_dir)
    return _apply_text_filter(
        docs, lambda df: apply_quality_rules(df, weights).where("kept")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that the boosted-tree classifier predicts to be low quality."""
    model = train_quality_classifier(spark, data_dir)
    return _apply_text_filter(
        docs, lambda df: score_quality(df, model).where("predicted = 1")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(repartition_if_small(docs))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute `n_chars` if present."""
    masked_df = mask_personal_data(repartition_if_small(docs))
    updated_cols = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return masked_df.withColumns(updated_cols)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document segment."""
    return pack_texts(repartition_if_small(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in `output_dir` or a new scratch
    directory by default, and read back as the input to the next stage.
    """
    docs = read_table(spark, data_dir)
    output_root = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _apply_text_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows whose text passes `filter_fn`, with only their original columns and values."""
    return filter_fn(
        repartition_if_small(docs).selectExpr("text", "struct(*) AS whole")
    ).select("whole.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    run_pipeline(build_session("corpus-pipeline"), **vars(parser.parse_args()))


if __name__ == "__main__":
    main()

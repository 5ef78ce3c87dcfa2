"""Predefined corpus queries over a data directory. Each query takes (spark, data_dir).

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality) for a subset of
the documents, and `pages` (page_id, url, html). Tokenizer files are loaded from TOKENIZER_DIR.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill.llm.boosting import BoostedTreesModel
from advertmill.llm.encoding import round_trip
from advertmill.llm.joins import with_ids
from advertmill.llm.main_text import extract_main_text
from advertmill.llm.near_duplicates import jaccard_join
from advertmill.llm.packing import pack_documents
from advertmill.llm.personal_data import PATTERN_KINDS, find_personal_data
from advertmill.llm.quality_classifier import fit_quality_classifier, score_quality
from advertmill.llm.quality_rules import apply_quality_rules, fit_log_ratios
from advertmill.llm.token_counts import count_tokens
from advertmill.llm.token_records import read_token_records, write_token_records
from advertmill.llm.vocabulary import resolve_tokenizer_path
from advertmill.operators.sizing import repartition_if_small
from advertmill.scratch import new_scratch_path
from advertmill.sources.files import input_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit_expr = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts_df.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_texts(_read_texts(spark, data_dir))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read back each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark)
    write_token_records(
        read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_records(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return round_trip(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it belongs to the holdout set."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), train_quality_classifier(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages_df = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, similarity to trusted text and quality filter result."""
    weights = train_log_ratios(spark, data_dir)
    return apply_quality_rules(_read_texts(spark, data_dir), weights).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return jaccard_join(_read_texts(spark, data_dir)).drop("n_rows")


def train_log_ratios(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Fit n-gram log ratios of the documents labelled high quality against the full corpus."""
    docs_df = _read_texts(spark, data_dir)
    trusted_df = with_ids(
        docs_df, read_table(spark, data_dir, "labels").where("quality = 1")
    )
    return fit_log_ratios(trusted_df, docs_df)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> BoostedTreesModel:
    """Train the quality classifier on the labelled documents, holding out a third of them."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_quality_classifier(_read_texts(spark, data_dir), train_labels_df)


def pack_texts(docs_df: DataFrame) -> DataFrame:
    """Pack documents into sequences by token count, adding one EOS token per document."""
    counts_df = count_tokens(
        docs_df.select("doc_id", "text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return pack_documents(counts_df.selectExpr("doc_id", "n_tokens + 1 AS n_tokens"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir)).select("doc_id", "text")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1

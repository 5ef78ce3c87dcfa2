"""Supervised document quality classifier that uses only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.arrays import Ragged
from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.boosting import BoostingParams, BoostedTreesModel, fit_boosted_trees
from advertmill.llm.text_statistics import TextStatistics


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTreesModel:
    """Fit boosted trees to `labels` (`doc_id`, `quality`) of at most `max_examples` documents.

    Labelled documents are sampled by smallest id hash, so the model does not depend on
    partitioning. Only their features are collected to the driver. Labels other than 0 and 1, and
    labels without a matching document, are ignored. An id with conflicting labels is labelled 0,
    and duplicate ids count once. With no training examples, the model scores every text 0.5.
    """
    sample = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = (
        with_arrow_columns(
            labelled, sanitize_text(), _compute_feature_lists, "features array<double>"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(list(examples["features"].to_numpy()))
    return fit_boosted_trees(features, examples["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: BoostedTreesModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= 0.5.

    Null texts are scored as empty strings, long texts are not truncated, and duplicate rows get
    identical scores. Existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.probabilities(_compute_feature_matrix(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_arrow_columns(
        docs, sanitize_text(text), score_batch, "score double, predicted int"
    )


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(TextStatistics(texts).features().values()))


def _compute_feature_lists(texts: pa.Array) -> list[pa.Array]:
    matrix = _compute_feature_matrix(texts)
    return [
        Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]).to_lists()
    ]

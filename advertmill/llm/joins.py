"""Lookup joins for large tables that minimize shuffling of document text and avoid key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.operators.sizing import can_broadcast, split_by_bitmap
from advertmill.operators.skew import salted_lookup_join

# Cast to string so that equal ids hash to the same value regardless of integer type.
_HASHED_ID = ["string(doc_id)"]


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids` (left semi join).

    The ids are broadcast if their measured size is small enough. Otherwise `docs` is prefiltered
    with a broadcast bitmap of the ids, and only possible matches are shuffled.
    """
    ids_df = ids.select("doc_id")
    if can_broadcast(ids_df):
        return _match_ids(docs, F.broadcast(ids_df), "left_semi")
    candidates_df, _ = split_by_bitmap(docs, ids_df, _HASHED_ID)
    return _match_ids(candidates_df, ids_df, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids` (left anti join).

    Limits shuffling in the same way as `with_ids`. `docs` may be scanned twice.
    """
    ids_df = ids.select("doc_id")
    if can_broadcast(ids_df):
        return _match_ids(docs, F.broadcast(ids_df), "left_anti")
    candidates_df, unmatched_df = split_by_bitmap(docs, ids_df, _HASHED_ID)
    return unmatched_df.union(_match_ids(candidates_df, ids_df, "left_anti"))


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join `lookup_df` (one row per key), broadcasting it if small and salting otherwise."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(df, lookup_df, key, spread_by=["doc_id"])


def _match_ids(docs: DataFrame, ids: DataFrame, join_type: str) -> DataFrame:
    ids_df = ids.toDF("listed_id")
    return docs.join(ids_df, docs["doc_id"] == ids_df["listed_id"], join_type)

"""Jobs that validate, archive and load landed responses of any kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmill.operators.api import parse_search_items
from advertmill.operators.pages import extract_job_links
from advertmill.operators.responses import SEARCH_API, SEARCH_PAGE, validate_responses
from advertmill.operators.sizing import can_broadcast
from advertmill.scratch import checkpoint
from advertmill.sources.rejects import RejectStore
from advertmill.sources.saved_responses import WholeFileSource
from advertmill.sources.tables import Table


def validate_and_store_rejects(responses: DataFrame, rejects: RejectStore) -> DataFrame:
    """Validate responses, store unparseable ones as rejects, and return the validation results."""
    validated_df = checkpoint(validate_responses(responses))
    flagged_df = validated_df.withColumn("problem", F.expr("nullif(verdict, 'ok')"))
    rejects.record("screen_responses", flagged_df)
    return validated_df


def archive_responses(responses: DataFrame, archive: Table) -> DataFrame:
    """Archive each response once, unmodified, for later reparsing; return the newly archived rows.

    Duplicates and already archived responses are identified by `seq` alone. If their keys can be
    broadcast, only the duplicates' bodies are shuffled, and all other new responses are written
    directly to the archive.
    """
    seq_counts_df = responses.groupBy("seq").count()
    unarchived_df = checkpoint(archive.lacking(seq_counts_df))
    duplicate_or_archived_df = checkpoint(
        seq_counts_df.join(unarchived_df.where("count = 1"), "seq", "left_anti").select(
            "seq"
        )
    )
    if can_broadcast(duplicate_or_archived_df):
        unique_df = responses.join(
            F.broadcast(duplicate_or_archived_df), "seq", "left_anti"
        )
        duplicates_df = responses.join(
            F.broadcast(unarchived_df.where("count > 1")), "seq", "left_semi"
        )
        new_df = unique_df.union(duplicates_df.dropDuplicates(["seq"]))
    else:
        new_df = responses.dropDuplicates(["seq"]).join(
            unarchived_df, "seq", "left_semi"
        )
    # Each parser filters on one kind, so sorting by kind lets it skip the other row groups.
    return archive.append(new_df.sortWithinPartitions("kind", "seq"))


def load_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the adverts listed in saved search responses ('.json') and results pages ('.html').

    Each row has the file's name and size, and an advert's position `pos`, id and title. A file with
    no adverts, including an empty or malformed one, yields a single row with `pos` 0.
    """
    source = WholeFileSource(spark, folder, (".json", ".html"))
    common_columns = ("seq AS file_name", "pos", "job_id")
    items_df = parse_search_items(source.as_responses(SEARCH_API, ".json")).where(
        "pos IS NOT NULL"
    )
    links_df = extract_job_links(source.as_responses(SEARCH_PAGE, ".html"), site_url="")
    adverts_df = items_df.selectExpr(*common_columns, "job_title").union(
        links_df.selectExpr(*common_columns, "link_text")
    )
    files_df = source.sizes().join(adverts_df, "file_name", "left").fillna(0, ["pos"])
    return files_df.select(*adverts_df.columns, "file_bytes")

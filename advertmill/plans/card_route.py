"""Jobs that write search result cards as CSV."""

from pyspark.sql import DataFrame

from advertmill.operators.cards import collect_unseen_cards, tag_job_cards
from advertmill.operators.columns import move_key_first
from advertmill.operators.pages import parse_job_cards, parse_job_details
from advertmill.operators.tagging import Dictionaries
from advertmill.plans.page_route import update_seen_index
from advertmill.scratch import cached, checkpoint
from advertmill.sources.store import Store
from advertmill.sources.tables import Table


def ingest_job_cards(responses: DataFrame, store: Store) -> DataFrame:
    """Append the first card of each unseen advert, with its details, to the card store.

    Returns the new cards as stored. The seen index is written last, so a rerun after a failure
    completes the index without duplicating cards.
    """
    with cached(parse_job_cards(responses)) as cards_df:
        seen_df = store.seen_index.read()
        unseen_df = checkpoint(
            collect_unseen_cards(cards_df, parse_job_details(responses), seen_df)
        )
        store.rejects.record("ingest_job_cards", cards_df)
    added_df = store.cards.insert_new(unseen_df)
    update_seen_index(unseen_df, store.seen_index, at="scraped_at")
    return move_key_first(added_df).fillna("")


def export_tagged_cards(
    responses: DataFrame, dictionaries: Dictionaries, target: Table
) -> DataFrame:
    """Overwrite `target` with all result cards, tagged with detail page keywords; return them."""
    tagged_df = checkpoint(tag_job_cards(responses, dictionaries))
    target.replace(tagged_df)
    return tagged_df

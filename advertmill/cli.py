"""Command-line interface. Each function in `COMMANDS` is a subcommand; parameters become flags."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from advertmill import schemas
from advertmill.operators.salary import RULE_SETS
from advertmill.operators.tagging import Dictionaries
from advertmill.plans import (
    api_route,
    card_route,
    export_route,
    landing,
    page_route,
    processing,
    publishing,
    snapshot_route,
)
from advertmill.queries.registry import named_queries
from advertmill.reports import dashboards
from advertmill.reports.selection import ALL, Selection
from advertmill.session import build_session
from advertmill.sources import saved_responses
from advertmill.sources.database import Database
from advertmill.sources.dictionaries import read_dictionary_folder
from advertmill.sources.files import CSV, FORMATS, PARQUET, write_file
from advertmill.sources.store import Store
from advertmill.sources.tables import Table
from advertmill.streaming import jobs as streams
from advertmill.streaming.feeds import Feed

CLI_OPTIONS = {
    "responses": {"help": "Parquet path of landed responses"},
    "raw_adverts": {"help": "Parquet path of adverts saved by the page collector"},
    "store": {"help": "root path of the stored tables"},
    "dictionaries": {"help": "folder of <name>_keywords.json files"},
    "exports": {"help": "folder of CSV exports"},
    "snapshots": {"help": "root path of the daily snapshots"},
    "dictionary_path": {"help": "folder of <name>_keywords.json files"},
    "target": {"help": "path of the table to replace"},
    "landing_path": {"help": "folder in which Parquet files arrive"},
    "progress_path": {"help": "folder in which this stream saves its progress"},
    "interval": {"help": "keep running with this pause, such as '5 minutes'"},
    "lateness": {
        "help": "ignore responses that are later than this, such as '14 days'"
    },
    "open_weeks": {
        "help": "ignore adverts for weeks before this many newest ones",
        "type": int,
    },
    "batch_size": {"help": "work on a sample of this many adverts", "type": int},
    "seed": {"help": "seed of that sample", "type": int},
    "limit": {
        "help": "rows per panel, or All",
        "type": lambda n: None if n == ALL else int(n),
    },
    "titles_by": {
        "help": "how titles are ranked",
        "choices": list(dashboards.TITLE_RANKINGS),
    },
    "kind": {"help": "kind of the responses, such as job_page"},
    "first_seq": {"help": "seq of the first of them", "type": int},
    "rules": {"help": "how pay text is read", "choices": list(RULE_SETS)},
    "file_format": {"choices": list(FORMATS)},
    "term_prefix": {"help": "only the search terms that start with this"},
    "name": {
        "help": "see list-queries",
        "choices": list(named_queries()),
        "metavar": "NAME",
    },
    "table": {
        "help": "one of %(choices)s",
        "choices": Store.table_names(),
        "metavar": "TABLE",
    },
    "url": {"help": "JDBC address of the database"},
    "mode": {"choices": ["replace", "append"]},
    "search_url": {"help": "address to which each phrase is appended as its link"},
    "data": {"help": "folder of <table>.parquet inputs"},
}

# Options that are resolved from a path or name to an object before being passed to a command.
INPUT_READERS = {
    "responses": lambda spark, path: PARQUET.reader(spark, schemas.RESPONSES).load(
        path
    ),
    "raw_adverts": lambda spark, path: PARQUET.reader(spark, schemas.RAW_ADVERTS).load(
        path
    ),
    "dictionaries": lambda spark, path: Dictionaries(
        read_dictionary_folder(spark, path)
    ),
    "rules": lambda spark, name: RULE_SETS[name],
    "store": Store,
}


def list_queries():
    """List the built-in queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(spark, name, data):
    """Run a built-in query against a data folder."""
    return named_queries()[name](spark, data)


def import_tables(store, data):
    """Import tables from a data folder into the store, skipping those that already exist."""
    store.import_tables(data)


def read_table(store, table):
    """Read a stored table to display it or export it with --output."""
    return getattr(store, table).read()


def sync_to_database(store, table, url, database_table, mode="replace"):
    """Overwrite a SQL table with a stored table, or append only the rows with new keys."""
    database = Database(store.spark, url)
    source_table = getattr(store, table)
    if mode == "replace":
        database.replace(source_table.read(), database_table)
    else:
        database.append(source_table.read(), database_table, source_table.keys)


def read_saved_responses(spark, folder, kind, first_seq=1):
    """Read saved response bodies of one kind as landed responses; write them with --output."""
    return saved_responses.read_saved_responses(spark, folder, kind, first_seq)


def load_saved_responses(spark, folder):
    """List the adverts in a folder of saved search API responses and results pages."""
    return landing.load_saved_responses(spark, folder)


def screen_responses(responses, store):
    """Validate responses, store unparseable ones as rejects, and count by kind and verdict."""
    return (
        landing.validate_and_store_rejects(responses, store.rejects)
        .groupBy("kind", "verdict")
        .count()
    )


def archive_responses(responses, store):
    """Add landed responses to the archive."""
    landing.archive_responses(responses, store.archive)


def ingest_api_jobs(responses, store):
    """Upsert adverts from search API responses."""
    api_route.ingest_api_jobs(responses, store.jobs, store.rejects)


def ingest_api_trends(responses, store):
    """Upsert vacancy counts from related-search API responses."""
    api_route.ingest_api_trends(responses, store.trends, store.rejects)


def catch_up_descriptions(
    responses, store, batch_size=None, seed=42, dictionaries=None
):
    """Backfill missing descriptions, then reprocess the adverts if dictionaries are given."""
    api_route.catch_up_descriptions(responses, store, batch_size, dictionaries, seed)


def process_full(store, dictionaries, rules="standard"):
    """Enrich all adverts that have a description."""
    jobs_df = store.jobs.read()
    descriptions_df = store.descriptions.read()
    processing.process_full(
        jobs_df, descriptions_df, dictionaries, store.processed, rules
    )


def process_incremental(store, dictionaries, rules="standard"):
    """Enrich unprocessed adverts that have a description."""
    jobs_df = store.jobs.read()
    descriptions_df = store.descriptions.read()
    processing.process_incremental(
        jobs_df, descriptions_df, dictionaries, store.processed, rules=rules
    )


def refresh_from_api(responses, store, dictionaries):
    """Run the API pipeline: ingest trends, adverts and descriptions, then enrich the adverts."""
    api_route.refresh_from_api(responses, store, dictionaries)


def ingest_result_counts(responses, store):
    """Append result counts from search results pages."""
    page_route.ingest_result_counts(responses, store.trend_counts, store.rejects)


def ingest_html_jobs(responses, store):
    """Append new adverts from search results and detail pages."""
    page_route.ingest_html_jobs(responses, store)


def process_page_adverts(raw_adverts, store, dictionaries, rules="standard"):
    """Enrich unprocessed raw adverts."""
    processed_table = store.page_processed
    rejects_table = store.rejects
    processing.process_page_adverts(
        raw_adverts, dictionaries, processed_table, rejects_table, rules
    )


def refresh_from_pages(responses, store, dictionaries):
    """Run the HTML pipeline: ingest result counts and new adverts, then enrich the adverts."""
    page_route.refresh_from_pages(responses, store, dictionaries)


def ingest_job_cards(responses, store):
    """Append new job cards to the CSV card store."""
    card_route.ingest_job_cards(responses, store)


def tag_job_cards(spark, responses, dictionaries, target):
    """Tag each job card with the keywords from its detail page and write the result as CSV."""
    card_route.export_tagged_cards(
        responses, dictionaries, Table(spark, target, file_format=CSV)
    )


def backfill_from_csv(spark, exports, target, store):
    """Load historical vacancy count exports into a typed table."""
    export_route.backfill_from_csv(exports, Table(spark, target), store.rejects)


def process_card_files(spark, exports, dictionaries, target, store):
    """Tag historical job card exports and write them as CSV."""
    table = Table(spark, target, file_format=CSV)
    export_route.process_card_files(exports, dictionaries, table, store.rejects)


def process_advert_files(spark, exports, dictionaries, target, store):
    """Enrich exports of scraped adverts and write them as CSV."""
    table = Table(spark, target, file_format=CSV)
    export_route.process_advert_files(exports, dictionaries, table, store.rejects)


def backfill_processed_adverts(exports, store, table="page_processed"):
    """Overwrite a processed table with an export of processed adverts."""
    export_route.backfill_processed_adverts(
        exports, getattr(store, table), store.rejects
    )


def consolidate_advert_history(spark, exports, target, store):
    """Merge API adverts, scraped adverts and historical card exports into one history table."""
    advert_dfs = (store.jobs.read(), store.raw_adverts.read())
    table = Table(spark, target)
    export_route.consolidate_advert_history(*advert_dfs, exports, table, store.rejects)


def write_daily_snapshots(raw_adverts, snapshots, file_format="parquet"):
    """Write raw adverts as one snapshot per search term, location and day."""
    snapshot_route.write_daily_snapshots(raw_adverts, snapshots, file_format)


def process_snapshots(spark, snapshots, dictionary_path, target, term_prefix=""):
    """Combine and enrich the daily snapshots."""
    snapshot_route.process_snapshots(
        spark, snapshots, dictionary_path, target, term_prefix
    )


def skills_dashboard(
    store,
    table="processed",
    role=ALL,
    location=ALL,
    industry=ALL,
    work_type=ALL,
    limit=10,
    titles_by="pay",
):
    """Build the skills dashboard panels for the selected filters."""
    selection = Selection(role, location, industry, work_type)
    return dashboards.skills_dashboard(
        read_table(store, table), selection, limit, titles_by
    )


def publish_dashboard_tables(store, target, table="processed", limit=None):
    """Materialize the skills dashboard panels for every filter combination."""
    publishing.publish_dashboard_tables(
        read_table(store, table), Table(store.spark, target), limit
    )


def salary_dashboard(store, dictionaries, table="processed"):
    """Build the salary dashboard panels."""
    return dashboards.salary_dashboard(read_table(store, table), dictionaries)


def salary_phrases(store, folder, search_url, table="processed"):
    """Write the phrases used instead of a salary figure, and their word cloud table, as CSV."""
    publishing.publish_salary_phrases(read_table(store, table), folder, search_url)


def stream_new_ids(store, landing_path, progress_path, interval=None):
    """Emit each new advert ID once as results pages arrive."""
    source = Feed(store.spark, landing_path, progress_path, interval)
    streams.stream_new_ids(source, store.seen_index, store.new_ids).awaitTermination()


def stream_api_jobs(store, landing_path, progress_path, interval=None):
    """Update the advert table as search API responses arrive."""
    source = Feed(store.spark, landing_path, progress_path, interval)
    streams.stream_api_jobs(source, store.jobs, store.rejects).awaitTermination()


def stream_trend_snapshots(
    store, landing_path, progress_path, interval=None, lateness=None
):
    """Update the trend table as related-search API responses arrive."""
    source = Feed(store.spark, landing_path, progress_path, interval)
    streams.stream_trend_snapshots(source, store.trends, lateness).awaitTermination()


def stream_process_jobs(
    store, dictionaries, landing_path, progress_path, interval=None
):
    """Enrich raw adverts as they arrive."""
    source = Feed(store.spark, landing_path, progress_path, interval)
    stream_query = streams.stream_process_jobs(
        source, dictionaries, store.page_processed, store.rejects
    )
    stream_query.awaitTermination()


def stream_skill_demand(
    store, dictionaries, landing_path, progress_path, interval=None, open_weeks=None
):
    """Update weekly skill counts as raw adverts arrive."""
    source = Feed(store.spark, landing_path, progress_path, interval)
    stream_query = streams.stream_skill_demand(
        source, dictionaries, store.weekly_demand, open_weeks
    )
    stream_query.awaitTermination()


COMMANDS = (
    list_queries,
    query,
    import_tables,
    read_table,
    sync_to_database,
    read_saved_responses,
    load_saved_responses,
    screen_responses,
    archive_responses,
    ingest_api_jobs,
    ingest_api_trends,
    catch_up_descriptions,
    process_full,
    process_incremental,
    refresh_from_api,
    ingest_result_counts,
    ingest_html_jobs,
    process_page_adverts,
    refresh_from_pages,
    ingest_job_cards,
    tag_job_cards,
    backfill_from_csv,
    process_card_files,
    process_advert_files,
    backfill_processed_adverts,
    consolidate_advert_history,
    write_daily_snapshots,
    process_snapshots,
    skills_dashboard,
    publish_dashboard_tables,
    salary_dashboard,
    salary_phrases,
    stream_new_ids,
    stream_api_jobs,
    stream_trend_snapshots,
    stream_process_jobs,
    stream_skill_demand,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "advertmill", description="Job-market analytics on Spark."
    )
    parser.add_argument(
        "--output", help="write a command's rows to this new .parquet or .csv path"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                flag_kwargs = (
                    {"required": True} if required else {"default": parameter.default}
                )
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(flag, **flag_kwargs, **CLI_OPTIONS.get(name, {}))
    return parser


def _run_command(command: Callable, options: dict) -> DataFrame | None:
    kwargs = {
        name: (
            INPUT_READERS[name](build_session(), value)
            if name in INPUT_READERS and value
            else value
        )
        for name, value in options.items()
    }
    if "spark" in inspect.signature(command).parameters:
        kwargs["spark"] = build_session()
    return command(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, writing any resulting DataFrame to `--output` or previewing it."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("advertmill").setLevel(logging.INFO)
    result_df = _run_command(command, options)
    if result_df is not None and output_path:
        write_file(result_df, output_path)
    elif result_df is not None:
        result_df.show(200, truncate=60)

"""Jobs that write report tables for tools outside Spark."""

from pyspark.sql import DataFrame

from advertmill.reports.dashboards import skills_dashboard_by_selection
from advertmill.reports.pay import build_word_cloud_table, undisclosed_salary_phrases
from advertmill.scratch import checkpoint
from advertmill.sources.files import write_file
from advertmill.sources.tables import Table


def publish_dashboard_tables(
    processed: DataFrame, panels: Table, limit: int | None = None
) -> DataFrame:
    """Overwrite `panels` with the skills dashboard for every facet selection and return it.

    Precomputing reduces each dashboard request to a lookup. Without `limit`, lists use the 'All'
    length setting.
    """
    return panels.replace(skills_dashboard_by_selection(processed, limit))


def publish_salary_phrases(
    processed: DataFrame, output_dir: str, search_url: str
) -> DataFrame:
    """Export the most common salary placeholder phrases and return their word-cloud table.

    Writes 'phrases.csv' and the semicolon-delimited 'word_cloud.csv', which must not already exist.
    """
    phrases = checkpoint(undisclosed_salary_phrases(processed))
    word_cloud = build_word_cloud_table(phrases, search_url)
    write_file(phrases, f"{output_dir}/phrases.csv")
    write_file(word_cloud, f"{output_dir}/word_cloud.csv", separator=";")
    return word_cloud

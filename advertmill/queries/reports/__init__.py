"""Queries that report on demand, pay and trends.

Adverts are enriched on the fly, using only the steps each report needs.
"""

from pyspark.sql import DataFrame, SparkSession

from advertmill.operators import enrich
from advertmill.plans import publishing
from advertmill.plans.api_route import process_store
from advertmill.queries.inputs import (
    build_described_adverts,
    create_store,
    build_adverts_with_pay,
    build_processed_adverts,
    read_dictionaries,
    read_responses,
    build_tagged_adverts,
)
from advertmill.reports import (
    advertisers,
    combinations,
    dashboards,
    demand,
    history,
    pay,
    qualifications,
    selection,
)
from advertmill.reports.selection import Selection
from advertmill.scratch import new_scratch_path
from advertmill.sources.files import read_input
from advertmill.sources.tables import Table

ROLE = "Data engineer"
SUBURB = "Port Averly Central"
INDUSTRY = "Software & Networks"
WEB_SEARCH_URL = "https://search.example/?q="


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of adverts that mention each skill."""
    return demand.skill_demand(build_tagged_adverts(spark, data_dir))


def language_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of adverts that mention each programming language."""
    return demand.language_demand(build_tagged_adverts(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills in data engineering adverts, with their share of those adverts."""
    jobs = enrich.clean_labels(read_input(spark, data_dir, "jobs"))
    tags = enrich.extract_advert_tags(
        selection.filter_facets(jobs, Selection(ROLE)),
        read_input(spark, data_dir, "jobs_descriptions"),
        read_dictionaries(spark, data_dir),
    )
    return demand.skill_demand(tags, limit=10)


def qualification_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of adverts by highest required qualification."""
    return qualifications.qualification_mix(build_tagged_adverts(spark, data_dir))


def classify_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each advert by highest qualification and whether it discloses a valid salary."""
    classified = qualifications.classify_qualification(
        build_processed_adverts(spark, data_dir)
    )
    return pay.flag_valid_salary(classified).select(
        "job_id", "qualification_class", "disclosure"
    )


def degree_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job cards by degree requirement and degree type."""
    dictionaries = read_dictionaries(spark, data_dir)
    return qualifications.degree_class_counts(
        read_responses(spark, data_dir), dictionaries
    )


def degree_requirement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job cards with and without a qualification requirement."""
    dictionaries = read_dictionaries(spark, data_dir)
    return qualifications.degree_requirement_counts(
        read_responses(spark, data_dir), dictionaries
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for each dashboard filter, given a selected role, suburb and industry."""
    adverts = build_described_adverts(spark, data_dir)
    return selection.facet_values(adverts, Selection(ROLE, SUBURB, INDUSTRY))


def filter_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one industry's full-time data engineering adverts with valid pay.

    Only titles matching 'engineer' are included.
    """
    facets = Selection(ROLE, job_classification=INDUSTRY, job_work_type="full time")
    return selection.filter_adverts(
        build_adverts_with_pay(spark, data_dir), facets, title_pattern="engineer"
    ).select(
        "job_id",
        "job_title",
        "advertiser_name",
        "job_location",
        "job_salary",
        "per_annum",
    )


def filter_unparsed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts whose salary text could not be parsed, to help improve the pay rules."""
    unparsed = selection.filter_unparsed_salaries(
        build_adverts_with_pay(spark, data_dir)
    )
    return unparsed.select("job_id", "job_salary", "salary_formatted")


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals used by the dashboard charts."""
    return demand.report_totals(build_processed_adverts(spark, data_dir))


def demand_by_all_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand for every facet selection available in the dashboard."""
    return demand.demand_by_all_facets(build_tagged_adverts(spark, data_dir))


def top_skills_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most in-demand skills per role and city."""
    return demand.top_skills_by_market(build_tagged_adverts(spark, data_dir))


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's share of adverts by month."""
    return demand.monthly_skill_trend(build_tagged_adverts(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence lift for pairs of skills or languages."""
    return combinations.skill_pairs(build_tagged_adverts(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skills and languages, with a minimum support of 0.5%."""
    return combinations.frequent_skill_sets(build_tagged_adverts(spark, data_dir))


def salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean annual, hourly and daily pay per title."""
    return pay.salary_by_title(build_adverts_with_pay(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-paid and the 100 most advertised titles."""
    return pay.top_titles(build_adverts_with_pay(spark, data_dir))


def common_title_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-paid engineering titles that are frequently advertised."""
    return pay.common_title_salaries(build_adverts_with_pay(spark, data_dir))


def rare_high_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-paid data titles that are rarely advertised."""
    return pay.rare_high_salaries(build_adverts_with_pay(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 skills with the highest mean pay."""
    dictionaries = read_dictionaries(spark, data_dir)
    return pay.salary_by_skill(
        build_processed_adverts(spark, data_dir, dictionaries), dictionaries
    )


def salary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 programming languages with the highest mean pay."""
    dictionaries = read_dictionaries(spark, data_dir)
    return pay.salary_by_language(
        build_processed_adverts(spark, data_dir, dictionaries), dictionaries
    )


def salary_by_exact_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages as in `salary_by_language`, matching exact labels instead of substrings."""
    dictionaries = read_dictionaries(spark, data_dir)
    adverts = build_processed_adverts(spark, data_dir, dictionaries)
    return pay.salary_by_language(adverts, dictionaries, whole_labels=True)


def salary_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean annual pay per work type."""
    return pay.salary_by_work_type(build_adverts_with_pay(spark, data_dir))


def salary_disclosure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many adverts disclose a valid salary."""
    return pay.salary_disclosure_rate(build_adverts_with_pay(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of valid annual salaries with 100 equal-width bins."""
    return pay.salary_histogram(build_adverts_with_pay(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 90th percentile of annual pay per skill."""
    return pay.approx_salary_quantiles(build_processed_adverts(spark, data_dir))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay for adverts with and without each skill, within each role."""
    return pay.skill_pay_premium(build_processed_adverts(spark, data_dir))


def undisclosed_salary_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common salary placeholder phrases and export them as CSV for a word cloud."""
    adverts = build_adverts_with_pay(spark, data_dir)
    return publishing.publish_salary_phrases(
        adverts, new_scratch_path(spark), WEB_SEARCH_URL
    )


def advertiser_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each advertiser's advert count, salary disclosure, median pay and top skill."""
    return advertisers.advertiser_profiles(build_processed_adverts(spark, data_dir))


def skills_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four skills dashboard panels for data engineers from the stored processed table."""
    processed = process_store(
        create_store(spark, data_dir), read_dictionaries(spark, data_dir)
    )
    return dashboards.skills_dashboard(processed, Selection(ROLE), limit=10)


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full-length skills dashboard panels for every facet selection."""
    store = create_store(spark, data_dir)
    process_store(store, read_dictionaries(spark, data_dir))
    panels = Table(spark, new_scratch_path(spark))
    return publishing.publish_dashboard_tables(store.processed.read(), panels)


def salary_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four salary dashboard panels from the stored processed table."""
    dictionaries = read_dictionaries(spark, data_dir)
    processed = process_store(create_store(spark, data_dir), dictionaries)
    return dashboards.salary_dashboard(processed, dictionaries)


def vacancy_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vacancy count with its change and seven-day moving average."""
    return history.vacancy_trend_changes(read_input(spark, data_dir, "jobs_trends"))


def open_adverts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored adverts open on each day, per role and city."""
    return history.open_adverts_by_day(read_input(spark, data_dir, "jobs"))


def advert_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's salary text history, which the advert table does not retain."""
    return history.advert_pay_history(read_responses(spark, data_dir))


def approx_distinct_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct advert count in search API results per role and week, with totals."""
    return history.approx_distinct_adverts(read_responses(spark, data_dir))

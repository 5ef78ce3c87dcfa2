"""Queries that run individual enrichment steps: text, tags, pay, dates and labels."""

from pyspark.sql import DataFrame, SparkSession

from advertmill.functions import text
from advertmill.operators import columns, enrich, salary, tagging
from advertmill.operators.cards import TOKEN_COLUMNS
from advertmill.operators.sizing import repartition_if_small
from advertmill.queries.inputs import read_dictionaries
from advertmill.reports import vocabulary
from advertmill.sources.files import read_input


def _read_salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "jobs")).select(
        "job_id", "job_salary"
    )


def _read_salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    canonicalized = salary.canonicalize_salary_text(_read_salary_texts(spark, data_dir))
    return salary.extract_salary_bounds(canonicalized)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each description to lowercase words separated by single spaces."""
    descriptions = repartition_if_small(
        read_input(spark, data_dir, "jobs_descriptions")
    )
    return descriptions.select(
        "job_id", text.normalize_text("job_description").alias("normalized")
    )


def tag_all_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each description with its skills, programming languages and qualifications."""
    descriptions = read_input(spark, data_dir, "jobs_descriptions")
    return enrich.replace_description_with_tags(
        descriptions, read_dictionaries(spark, data_dir)
    )


def convert_tag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each description's tags to one row per label, for tools that cannot split strings."""
    tags = tag_all_dictionaries(spark, data_dir)
    return columns.explode_tags(tags, "job_id", *tagging.STANDARD_COLUMNS.values())


def audit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts per word and dictionary token, to find unused tokens and candidate keywords."""
    descriptions = repartition_if_small(
        read_input(spark, data_dir, "jobs_descriptions")
    )
    return vocabulary.audit_dictionaries(
        descriptions, read_input(spark, data_dir, "dictionaries")
    )


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag programming languages in normalized descriptions, including those written as 'A/B'."""
    descriptions = normalize_text(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    return tagging.tag_keywords(
        descriptions,
        dictionaries,
        tagging.PROGRAMMING,
        text="normalized",
        normalized=True,
    ).drop("normalized")


def match_keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary tokens matched in each normalized description, to explain its tags."""
    descriptions = normalize_text(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    matched = tagging.match_keyword_tokens(
        descriptions, dictionaries, TOKEN_COLUMNS, "normalized"
    )
    return matched.drop("normalized")


def canonicalize_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the notation for ranges, pay periods and thousands in each salary text."""
    return salary.canonicalize_salary_text(_read_salary_texts(spark, data_dir)).drop(
        "job_salary"
    )


def extract_salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lower and upper bounds from each advert's salary text."""
    return _read_salary_bounds(spark, data_dir).select("job_id", "low", "high")


def infer_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each advert's pay is hourly, daily, fortnightly or annual."""
    periods = salary.infer_pay_period(_read_salary_bounds(spark, data_dir))
    return periods.select("job_id", "pay_period", "multiplier")


def repair_salary_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's salary bounds with factor-of-1,000 scale mismatches corrected."""
    return salary.repair_salary_scale(_read_salary_bounds(spark, data_dir)).select(
        "job_id", "low", "high"
    )


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advert's annual salary range and its annual, hourly and daily pay."""
    return salary.normalize_salaries(_read_salary_texts(spark, data_dir)).drop(
        "job_salary"
    )


def normalize_salaries_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw advert salaries without pay period inference or scale repair."""
    salary_texts = read_input(spark, data_dir, "raw_adverts").select(
        "seq", "job_salary"
    )
    return salary.normalize_salaries(salary_texts, salary.BASIC_RULES).select(
        "seq", *salary.PAY_COLUMNS
    )


def normalize_salaries_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize salaries with known parsing errors corrected, and flag the rows that changed."""
    comparison = salary.compare_pay_rules(
        _read_salary_texts(spark, data_dir), salary.CORRECTED_RULES
    )
    return comparison.select("job_id", *salary.PAY_COLUMNS, "changed")


def resolve_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw advert's posted date and add day and month keys."""
    with_dates = enrich.resolve_posted_dates(read_input(spark, data_dir, "raw_adverts"))
    return enrich.add_date_keys(with_dates).select(
        "seq", "posted_date", "posted_day", "posted_month"
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw advert's search term, date, work type and salary text for the dashboards."""
    cleaned = enrich.clean_labels(read_input(spark, data_dir, "raw_adverts"))
    return cleaned.select(
        "seq", "search_keywords", "search_date", "job_work_type", "job_salary"
    )

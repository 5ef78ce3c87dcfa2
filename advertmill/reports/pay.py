"""Salary reports by title, skill, language and work type, and salary disclosure rates."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import split_tags
from advertmill.operators.ranking import with_share_of_total, top_n_ascending, top_n
from advertmill.operators.tagging import PROGRAMMING, SKILL, Dictionaries
from advertmill.reports.demand import group_total, explode_labels_with_total
from advertmill.reports.selection import (
    PLAUSIBLE_PAY_BAND,
    VALID_PAY_BAND,
    PayBand,
    filter_salary_band,
    filter_titles,
    filter_unparsed_salaries,
)

DEFAULT_CHART_LIMIT = 30
MAX_TITLE_LENGTH = 35
WORD_CLOUD_COLOR = "#ff7f0e"


def salary_by_title(
    adverts: DataFrame,
    title_length: int = MAX_TITLE_LENGTH,
    band: PayBand = PLAUSIBLE_PAY_BAND,
) -> DataFrame:
    """Return mean annual, hourly and daily pay, grouped by title truncated to `title_length`."""
    filtered_df = filter_salary_band(adverts, band).where("job_title IS NOT NULL")
    return filtered_df.groupBy(
        F.substring("job_title", 1, title_length).alias("job_title")
    ).agg(
        F.count("*").alias("adverts"),
        *(
            F.avg(pay_col).alias(f"mean_{pay_col}")
            for pay_col in ("per_annum", "per_hour", "per_day")
        ),
    )


def top_titles(adverts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top titles by mean pay (`ranked_by` 'salary') and by advert count ('count')."""
    titles_df = salary_by_title(adverts).select(
        "job_title", "adverts", "mean_per_annum"
    )

    def rank_titles(ranking_name: str, measure: str) -> DataFrame:
        top_df = top_n(titles_df, measure, "job_title", limit)
        return top_df.select(
            F.lit(ranking_name).alias("ranked_by"), "rank_no", *titles_df.columns
        )

    return rank_titles("salary", "mean_per_annum").union(
        rank_titles("count", "adverts")
    )


def salary_by_matching_title(adverts: DataFrame, pattern: str) -> DataFrame:
    """Return the valid-pay advert count and mean pay for each full title matching a pattern."""
    grouped_by_title = filter_titles(filter_salary_band(adverts), pattern).groupBy(
        "job_title"
    )
    return grouped_by_title.agg(
        F.count("*").alias("adverts"), F.avg("per_annum").alias("mean_pay")
    )


def common_title_salaries(
    adverts: DataFrame,
    pattern: str = "engineer",
    count_threshold: int = 5,
    limit: int = DEFAULT_CHART_LIMIT,
) -> DataFrame:
    """Return the highest-paid matching titles with more than `count_threshold` adverts."""
    common_titles_df = salary_by_matching_title(adverts, pattern).where(
        f"adverts > {count_threshold:d}"
    )
    return top_n_ascending(common_titles_df, "mean_pay", "job_title", limit)


def rare_high_salaries(
    adverts: DataFrame,
    pattern: str = "data",
    count_threshold: int = 5,
    pay_threshold: int = 300_000,
    limit: int = DEFAULT_CHART_LIMIT,
    title_length: int = 30,
) -> DataFrame:
    """Return the highest-paid matching titles with fewer than `count_threshold` adverts.

    Mean pay must exceed `pay_threshold`. Titles are truncated for display only.
    """
    titles_df = salary_by_matching_title(adverts, pattern)
    rare_titles_df = titles_df.where(
        f"adverts < {count_threshold:d} AND mean_pay > {pay_threshold:d}"
    )
    display_title = F.substring("job_title", 1, title_length).alias("job_title")
    top_df = top_n_ascending(rare_titles_df, "mean_pay", "job_title", limit)
    return top_df.select("list_no", display_title, "adverts", "mean_pay")


def _aggregate_pay_by_label(tag_set_totals: DataFrame, labels: Column) -> DataFrame:
    return (
        tag_set_totals.select(F.explode(labels).alias("label"), "adverts", "pay")
        .groupBy("label")
        .agg(F.sum("adverts").alias("adverts"), F.sum("pay").alias("pay"))
    )


def _aggregate_pay_by_label_substring(
    tag_set_totals: DataFrame, dictionaries: Dictionaries, dictionary: str
) -> DataFrame:
    """Apply `_aggregate_pay_by_label` to every dictionary label that is a substring of `tags`."""
    if dictionaries.inline_entries is not None:
        labels = {
            e.label for e in dictionaries.inline_entries if e.dictionary == dictionary
        }
        label_array = F.from_json(F.lit(json.dumps(sorted(labels))), "array<string>")
        return _aggregate_pay_by_label(
            tag_set_totals,
            F.filter(label_array, lambda label: F.contains("tags", label)),
        )
    # Too many labels to test individually, so aggregate the substrings of each label length instead.
    labels_df = dictionaries.entries.where(F.col("dictionary") == dictionary).select(
        "label"
    )
    label_lengths = labels_df.agg(F.collect_set(F.length("label"))).scalar()
    substrings = F.expr(
        """array_distinct(flatten(transform(lengths, n ->
               transform(sequence(1, greatest(length(tags), 1)), i -> substring(tags, i, n)))))"""
    )
    substring_totals_df = _aggregate_pay_by_label(
        tag_set_totals.withColumn("lengths", label_lengths), substrings
    )
    return substring_totals_df.join(labels_df, "label", "left_semi")


def salary_by_tag(
    adverts: DataFrame,
    dictionaries: Dictionaries,
    dictionary: str,
    whole_labels: bool = False,
    count_threshold: int = 10,
    limit: int = DEFAULT_CHART_LIMIT,
) -> DataFrame:
    """Return the top dictionary labels by mean valid pay with more than `count_threshold` adverts.

    By default labels are matched as substrings of the tag string, as in the published charts, so
    'MokaScript' also counts towards 'Moka'. Set `whole_labels` to require exact matches.
    """
    tags = F.col(dictionaries.columns[dictionary]).alias("tags")
    tag_set_totals_df = (
        filter_salary_band(adverts)
        .groupBy(tags)
        .agg(F.count("*").alias("adverts"), F.sum("per_annum").alias("pay"))
    )
    if whole_labels:
        label_totals_df = _aggregate_pay_by_label(tag_set_totals_df, split_tags("tags"))
    else:
        label_totals_df = _aggregate_pay_by_label_substring(
            tag_set_totals_df, dictionaries, dictionary
        )
    mean_pay_df = label_totals_df.where(f"adverts > {count_threshold:d}").selectExpr(
        "label", "adverts", "bround(pay / adverts, 2) AS mean_pay"
    )
    return top_n_ascending(mean_pay_df, "mean_pay", "label", limit)


def salary_by_skill(
    adverts: DataFrame, dictionaries: Dictionaries, **options
) -> DataFrame:
    """Compute `salary_by_tag` for skills."""
    return salary_by_tag(adverts, dictionaries, SKILL, **options)


def salary_by_language(
    adverts: DataFrame, dictionaries: Dictionaries, **options
) -> DataFrame:
    """Compute `salary_by_tag` for programming languages."""
    return salary_by_tag(adverts, dictionaries, PROGRAMMING, **options)


def salary_by_work_type(
    adverts: DataFrame, band: PayBand = VALID_PAY_BAND
) -> DataFrame:
    """Return the advert count and mean annual pay for each non-null work type."""
    filtered_df = filter_salary_band(adverts, band).where("job_work_type IS NOT NULL")
    return filtered_df.groupBy("job_work_type").agg(
        F.count("*").alias("adverts"), F.bround(F.avg("per_annum"), 2).alias("mean_pay")
    )


def flag_valid_salary(adverts: DataFrame, band: PayBand = VALID_PAY_BAND) -> DataFrame:
    """Add a `disclosure` column indicating whether the advert states a salary within `band`."""
    disclosure = F.when(band.holds(), "Salary Mentioned").otherwise(
        "Salary Not Mentioned"
    )
    return adverts.withColumn("disclosure", disclosure)


def salary_disclosure_rate(
    adverts: DataFrame, band: PayBand = VALID_PAY_BAND
) -> DataFrame:
    """Return the count and share of adverts with and without a salary within `band`."""
    grouped_by_disclosure = flag_valid_salary(adverts, band).groupBy("disclosure")
    return with_share_of_total(
        grouped_by_disclosure.agg(F.count("*").alias("adverts")), "adverts", digits=1
    )


def salary_histogram(
    adverts: DataFrame, bins: int = 100, band: PayBand = VALID_PAY_BAND
) -> DataFrame:
    """Count adverts in equal-width bins of a pay band; the last bin includes its upper bound."""
    bin_width, remainder = divmod(band.high - band.low, bins)
    if remainder:
        raise ValueError(f"{bins} bins do not divide the band into whole amounts")
    binned_df = filter_salary_band(adverts, band).selectExpr(
        f"int(least(floor((per_annum - {band.low}) / {bin_width}) + 1, {bins})) AS bin_no",
        "1 AS n",
    )
    all_bins_df = adverts.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin_no")
        .agg(F.sum("n").alias("adverts"))
        .selectExpr(
            "bin_no",
            f"{band.low}L + (bin_no - 1) * {bin_width}L AS bin_from",
            f"{band.low}L + bin_no * {bin_width}L AS bin_to",
            "adverts",
        )
    )


def approx_salary_quantiles(
    adverts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate valid-pay percentiles per skill from mergeable sketches, with rank error 1/`accuracy`."""
    quantiles = F.percentile_approx(
        "per_annum", [p / 100 for p in percentiles], accuracy
    )
    return (
        filter_salary_band(adverts)
        .select(F.explode(split_tags("skill")).alias("label"), "per_annum")
        .groupBy("label")
        .agg(F.count("*").alias("adverts"), quantiles.alias("pay"))
        .selectExpr(
            "label",
            "adverts",
            *(f"pay[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def skill_pay_premium(adverts: DataFrame) -> DataFrame:
    """Compare the mean valid pay of adverts with and without each skill, within each role."""
    role_cols = ["search_keywords"]
    return (
        filter_salary_band(adverts)
        .select(*role_cols, explode_labels_with_total("skill"), "per_annum")
        .groupBy(*role_cols, "label")
        .agg(F.count("*").alias("adverts"), F.sum("per_annum").alias("pay"))
        .withColumns(
            {
                f"role_{name}": group_total(name, role_cols)
                for name in ("adverts", "pay")
            }
        )
        .where("label IS NOT NULL")
        .selectExpr(
            *role_cols,
            "label",
            "adverts AS adverts_with",
            "pay / adverts AS mean_pay_with",
            "role_adverts - adverts AS adverts_without",
            "try_divide(role_pay - pay, role_adverts - adverts) AS mean_pay_without",
        )
        .withColumn("pay_ratio", F.try_divide("mean_pay_with", "mean_pay_without"))
    )


def undisclosed_salary_phrases(
    adverts: DataFrame, limit: int = 25, exclude: str = "55k"
) -> DataFrame:
    """Return the most frequent salary phrases that contain letters but no parsed amount.

    Phrases containing `exclude` are dropped after the limit is applied.
    """
    unparsed_df = filter_unparsed_salaries(adverts).where("job_salary RLIKE '[a-zA-Z]'")
    counts_df = unparsed_df.groupBy(F.col("job_salary").alias("phrase")).agg(
        F.count("*").alias("adverts")
    )
    top_phrases_df = counts_df.orderBy(F.desc("adverts"), "phrase").limit(limit)
    return top_phrases_df.where(~F.col("phrase").contains(exclude))


def build_word_cloud_table(
    phrase_counts: DataFrame, search_url: str, color: str = WORD_CLOUD_COLOR
) -> DataFrame:
    """Format phrase counts for word-cloud tools, appending each phrase to `search_url` as its link."""
    return phrase_counts.select(
        F.col("adverts").alias("weight"),
        F.col("phrase").alias("word"),
        F.lit(color).alias("color"),
        F.concat(F.lit(search_url), "phrase").alias("url"),
    )

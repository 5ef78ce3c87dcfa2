"""Datasets for the skills and salary dashboards, each a single table with a `panel` column.

Each panel scans its own subset of the processed advert columns, so pass in a materialized table.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.text import split_tags
from advertmill.operators.merge import union_batches
from advertmill.operators.ranking import percent, top_n_per_group, top_n
from advertmill.operators.tagging import Dictionaries
from advertmill.reports import demand, pay
from advertmill.reports.qualifications import classify_qualification, qualification_mix
from advertmill.reports.selection import (
    FACETS,
    PLAUSIBLE_PAY_BAND,
    WITHIN_MARKET,
    Selection,
    filter_facets,
    filter_salary_band,
    split_markets_by_size,
    cube_by_facets,
)

# Title cardinality is unbounded, so this cap applies when the requested list length is 'All'.
DEFAULT_TITLE_LIMIT = 100
TITLE_RANKINGS = {"pay": "mean_per_annum", "count": "adverts"}


def _union_panels(panels: dict[str, DataFrame], *columns: str) -> DataFrame:
    panel_dfs = (
        df.select(F.lit(name).alias("panel"), *columns) for name, df in panels.items()
    )
    return reduce(DataFrame.union, panel_dfs)


def skills_dashboard(
    processed_adverts: DataFrame,
    selection: Selection,
    limit: int | None = 10,
    rank_titles_by: str = "pay",
) -> DataFrame:
    """Return the top skills, languages, qualifications and titles for a facet selection.

    `measure` is the share of adverts, or the mean annual pay in the 'salary' panel, whose titles
    are ranked by 'pay' or 'count'. `based_on` is the panel's sample size. If `limit` is None, the
    first three panels are unlimited and the last is capped at `DEFAULT_TITLE_LIMIT`.
    """
    adverts = filter_facets(processed_adverts, selection)
    qualifications_df = qualification_mix(adverts).withColumnRenamed(
        "qualification_class", "label"
    )
    titles_df = pay.salary_by_title(adverts).withColumnRenamed("job_title", "label")
    panels = {
        "skill": demand.skill_demand(adverts, limit),
        "language": demand.language_demand(adverts, limit),
        "qualification": top_n(qualifications_df, "adverts", "label", limit),
        "salary": top_n(
            titles_df,
            TITLE_RANKINGS[rank_titles_by],
            "label",
            limit or DEFAULT_TITLE_LIMIT,
        ),
    }
    column_mapping = {"share_pct": "measure", "mean_per_annum": "measure"}
    panels = {
        name: df.withColumnsRenamed(column_mapping) for name, df in panels.items()
    }
    sample_sizes = adverts.agg(
        F.array(F.count("*"), F.count_if(PLAUSIBLE_PAY_BAND.holds()))
    ).scalar()
    sample_size = F.get(sample_sizes, F.expr("if(panel = 'salary', 1, 0)"))
    dashboard_df = _union_panels(panels, "rank_no", "label", "adverts", "measure")
    return dashboard_df.withColumn("based_on", sample_size)


def skills_dashboard_by_selection(
    processed_adverts: DataFrame, limit: int | None = None
) -> DataFrame:
    """Compute `skills_dashboard` for every non-empty facet selection; a null facet means 'All'.

    Titles are ranked by pay in 'salary' and by count in 'title_count'. Each small market is
    aggregated within a single partition. Large markets are pre-aggregated by facet combination,
    and each task applies the title limit before the shuffle.
    """
    small_markets_df, large_markets_df = split_markets_by_size(processed_adverts)
    return union_batches(
        _build_tag_panels(_build_tag_entries(small_markets_df), limit),
        _build_title_panels(
            _build_title_entries(small_markets_df), limit or DEFAULT_TITLE_LIMIT
        ),
        _build_tag_panels(
            _sum_measures(_build_tag_entries(large_markets_df), "adverts"), limit
        ),
        _build_title_panels(
            _sum_measures(_build_title_entries(large_markets_df), "adverts", "pay"),
            limit or DEFAULT_TITLE_LIMIT,
        ),
    ).select(*FACETS, "panel", "rank_no", "label", "adverts", "measure", "based_on")


def _build_tag_entries(processed_adverts: DataFrame) -> DataFrame:
    """Explode adverts into one row per advert, tag `panel` and `label`."""
    labels_by_panel = {
        "skill": split_tags("skill"),
        "language": split_tags("programming"),
        "qualification": F.array("qualification_class"),
    }
    labels_map = F.map_from_arrays(
        F.lit(list(labels_by_panel)), F.array(*labels_by_panel.values())
    )
    return (
        classify_qualification(processed_adverts)
        .select(*FACETS, F.explode(labels_map).alias("panel", "labels"))
        .select(
            *FACETS,
            "panel",
            F.explode("labels").alias("label"),
            F.lit(1).alias("adverts"),
        )
    )


def _build_title_entries(processed_adverts: DataFrame) -> DataFrame:
    """Explode each advert with plausible pay into a title row and a null-label row for the total."""
    title_array = F.array_compact(
        F.array(F.substring("job_title", 1, pay.MAX_TITLE_LENGTH))
    )
    return filter_salary_band(processed_adverts, PLAUSIBLE_PAY_BAND).select(
        *FACETS,
        F.explode(F.array_append(title_array, F.lit(None))).alias("label"),
        F.lit(1).alias("adverts"),
        F.col("per_annum").alias("pay"),
    )


def _sum_measures(entries: DataFrame, *measures: str) -> DataFrame:
    """Sum the measure columns, grouping by all other columns."""
    group_cols = entries.drop(*measures).columns
    return entries.groupBy(*group_cols).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def _build_tag_panels(entries: DataFrame, limit: int | None) -> DataFrame:
    """Build the skill, language and qualification panels for every selection in the input markets."""
    cube_df = cube_by_facets(entries, ["panel", "label"], ["adverts"], WITHIN_MARKET)
    # Each advert has exactly one qualification class, so before the limit these sum to the total.
    total = F.expr("sum(if(panel = 'qualification', adverts, 0))").over(
        Window.partitionBy(*FACETS)
    )
    ranked_df = (
        top_n_per_group(cube_df, [*FACETS, "panel"], "adverts", "label", limit=None)
        .withColumn("based_on", total)
        .withColumn("measure", percent("adverts", "based_on", 2))
    )
    return ranked_df if limit is None else ranked_df.where(F.col("rank_no") <= limit)


def _build_title_panels(entries: DataFrame, limit: int) -> DataFrame:
    """Build the 'salary' and 'title_count' panels for every selection in the input markets."""
    group_cols = [*FACETS, "panel"]
    cube_df = (
        cube_by_facets(entries, ["label"], ["adverts", "pay"], WITHIN_MARKET)
        .withColumn("measure", F.expr("pay / adverts"))
        .withColumn("panel", F.explode(F.lit(["salary", "title_count"])))
    )
    # Rank the total row first so that the top-N filter retains it.
    score = F.expr(
        "if(label IS NULL, double('inf'), if(panel = 'salary', measure, adverts))"
    )
    return (
        top_n_per_group(
            cube_df.withColumn("score", score), group_cols, "score", "label", limit + 1
        )
        .withColumn("based_on", demand.group_total("adverts", group_cols))
        .where("label IS NOT NULL")
        .withColumn("rank_no", F.col("rank_no") - 1)
    )


def salary_dashboard(
    processed_adverts: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return the highest-paid common titles, rare titles, skills and languages.

    Each panel is numbered in ascending order of pay. `based_on` is the number of adverts with
    valid pay.
    """
    column_mapping = {"job_title": "label"}
    panels = {
        "common_title": pay.common_title_salaries(processed_adverts).withColumnsRenamed(
            column_mapping
        ),
        "rare_title": pay.rare_high_salaries(processed_adverts).withColumnsRenamed(
            column_mapping
        ),
        "skill": pay.salary_by_skill(processed_adverts, dictionaries),
        "language": pay.salary_by_language(processed_adverts, dictionaries),
    }
    sample_size = filter_salary_band(processed_adverts).agg(F.count("*")).scalar()
    dashboard_df = _union_panels(panels, "list_no", "label", "adverts", "mean_pay")
    return dashboard_df.withColumn("based_on", sample_size)

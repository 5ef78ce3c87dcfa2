"""Consolidate observations from all collectors into one history record per advert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import join_tags
from advertmill.operators.merge import union_batches

# Sources in priority order, highest first. Breaks ties between observations on the same day.
SOURCES = ("api", "page", "card")
DETAIL_COLUMNS = ("job_title", "advertiser_name", "job_classification", "job_salary")


def build_advert_history(
    jobs: DataFrame, raw_adverts: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return each advert's latest details, sources, observation count and first and last seen dates.

    An observation with a null date is treated as the oldest. Same-day ties go to the last saved
    page or, among cards, to the one whose details sort first. Observations are partially
    aggregated before the shuffle.
    """
    cards = cards.withColumnsRenamed(
        {"company": "advertiser_name", "scrape_date": "search_date"}
    )
    observations_df = union_batches(
        *(
            df.select(
                "job_id",
                *(name for name in (*DETAIL_COLUMNS, "seq") if name in df.columns),
                F.to_date("search_date").alias("day"),
                F.lit(source).alias("source"),
                F.lit(priority).alias("trust"),
            )
            for priority, (source, df) in enumerate(
                zip(SOURCES, (jobs, raw_adverts, cards))
            )
        )
    )
    # min_by picks the smallest struct. Bitwise NOT sorts seq descending without risk of overflow.
    sort_keys = ["isnull(day)", "-unix_date(day)", "trust", "~seq"]
    sort_keys += [key for name in DETAIL_COLUMNS for key in (f"isnull({name})", name)]
    details = F.struct(*DETAIL_COLUMNS, F.col("source").alias("latest_source"))
    return (
        observations_df.where("job_id IS NOT NULL")
        .groupBy("job_id")
        .agg(
            F.min_by(details, F.struct(*map(F.expr, sort_keys))).alias("latest"),
            join_tags(F.collect_set("source")).alias("sources"),
            F.count("*").alias("sightings"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .select("job_id", "latest.*", "sources", "sightings", "first_seen", "last_seen")
    )

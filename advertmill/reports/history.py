"""Time series reports on vacancy counts, salary text and open adverts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmill.functions.dates import week_start
from advertmill.functions.text import label_search_term
from advertmill.operators.api import extract_advert_observations
from advertmill.operators.skew import explode_range, with_range_slices

# A sketch retains 2^14 hashes: counts are exact up to that size, with about 0.8% error above it.
SKETCH_LOG_SIZE = 14


def vacancy_trend_changes(trends: DataFrame) -> DataFrame:
    """Add the change since the previous vacancy count and a seven-day moving average.

    A series has at most one count per day, so window partitions are bounded by the date range.
    """
    daily_window = Window.partitionBy("keywords", "search_location").orderBy(
        F.unix_date("search_date")
    )
    return trends.where("total_jobs IS NOT NULL").withColumns(
        {
            "days_since_previous": F.datediff(
                "search_date", F.lag("search_date").over(daily_window)
            ),
            "jobs_change": F.col("total_jobs") - F.lag("total_jobs").over(daily_window),
            "mean_7d": F.avg("total_jobs").over(daily_window.rangeBetween(-6, 0)),
        }
    )


def open_adverts_by_day(jobs: DataFrame) -> DataFrame:
    """Count the open, newly opened and last-seen adverts per role, city and day.

    An advert is open from its posting date through its last observation, or only on the latter day
    if the posting date is null or later. Adverts are pre-aggregated into daily open and close
    counts, which bounds window partitions by the date range and avoids a row per advert per day.
    """
    market_cols = ("search_keywords", "search_location")
    first_day_expr = "unix_date(least(job_posted_time, search_date))"
    events_expr = f"stack(2, {first_day_expr}, 1, 0, unix_date(search_date), 0, 1) AS (day, opens, closes)"
    daily_changes_df = (
        jobs.withColumn("search_keywords", label_search_term("search_keywords"))
        .selectExpr(*market_cols, events_expr)
        .groupBy(*market_cols, "day")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    )
    daily_window = Window.partitionBy(*market_cols).orderBy("day")
    net_open_count = F.sum(F.col("opens") - F.col("closes")).over(daily_window)
    intervals_df = daily_changes_df.withColumns(
        {"staying": net_open_count, "next_change": F.lead("day").over(daily_window)}
    )
    last_day = F.expr("if(staying > 0, next_change - 1, day)")
    return explode_range(intervals_df, F.col("day"), last_day, "open_day").selectExpr(
        *market_cols,
        "date_from_unix_date(open_day) AS open_date",
        "staying + if(open_day = day, closes, 0) AS open_adverts",
        "if(open_day = day, opens, 0) AS first_day_adverts",
        "if(open_day = day, closes, 0) AS last_day_adverts",
    )


def advert_pay_history(responses: DataFrame) -> DataFrame:
    """Build each advert's salary history (SCD Type 2), with a version per run of identical text.

    Promoted adverts can skew the data, so observations are never windowed by advert alone. Runs of
    consecutive observations are detected within range slices. A summary row per slice then gives
    the number of earlier versions and whether its first run continues the previous version.
    """
    order_cols = ("search_date", "seq", "pos")
    observations_df = extract_advert_observations(
        responses, "search_date", "job_salary"
    )
    slice_window = Window.partitionBy("job_id", "_slice").orderBy(*order_cols)
    # Wrap in a struct to distinguish a null salary from a missing previous row.
    salary_struct = F.struct("job_salary")
    is_run_start = ~salary_struct.eqNullSafe(F.lag(salary_struct).over(slice_window))
    runs_df = (
        with_range_slices(observations_df, ["job_id", *order_cols])
        .withColumn("starts_run", is_run_start.cast("int"))
        .withColumn("run_no", F.sum("starts_run").over(slice_window))
        .groupBy("job_id", "_slice", "run_no", "job_salary")
        .agg(
            F.min("search_date").alias("first_seen"),
            F.max("search_date").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )
    return (
        runs_df.join(_compute_version_offsets(runs_df), ["job_id", "_slice"])
        .withColumn("version_no", F.expr("int(versions_before + run_no)"))
        .groupBy("job_id", "version_no", "job_salary")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.expr("version_no = max(versions)").alias("is_current"),
        )
    )


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """Count, per advert and slice, the versions ending before the slice and the advert's total."""
    slice_summary_df = runs.groupBy("job_id", "_slice").agg(
        F.max("run_no").alias("runs"),
        F.min_by(F.struct("job_salary"), "run_no").alias("opening_text"),
        F.max_by(F.struct("job_salary"), "run_no").alias("closing_text"),
    )
    advert_window = Window.partitionBy("job_id")
    ordered_window = advert_window.orderBy("_slice")
    is_continuation = F.col("opening_text").eqNullSafe(
        F.lag("closing_text").over(ordered_window)
    )
    return slice_summary_df.withColumn(
        "begun", F.col("runs") - is_continuation.cast("int")
    ).select(
        "job_id",
        "_slice",
        (F.sum("begun").over(ordered_window) - F.col("runs")).alias("versions_before"),
        F.sum("begun").over(advert_window).alias("versions"),
    )


def approx_distinct_adverts(responses: DataFrame) -> DataFrame:
    """Count observations and estimate distinct adverts per role and week.

    A null role or week marks a total. Each observation is added to one sketch, and totals are
    computed by merging sketches. A theta sketch retains the smallest hashes, so its estimate
    depends only on the set of IDs, not on their order or on duplicates.
    """
    observations_df = extract_advert_observations(
        responses, "search_keywords", "search_date"
    )
    search_term = F.expr("coalesce(lower(search_keywords), 'unknown') AS term")
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("ids", SKETCH_LOG_SIZE)
    )
    return (
        observations_df.groupBy(
            search_term, week_start("search_date").alias("week_start")
        )
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("job_id", SKETCH_LOG_SIZE).alias("ids"),
        )
        .cube("term", "week_start")
        .agg(F.sum("n").alias("sightings"), distinct_estimate.alias("distinct_adverts"))
    )

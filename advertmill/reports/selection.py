"""Advert filters by facet, pay band and title, and helpers for aggregating across facets."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import UNKNOWN
from advertmill.operators.merge import anti_join, semi_join
from advertmill.scratch import checkpoint_to_parquet

ALL = "All"


@dataclass(frozen=True)
class Selection:
    """The dashboard's four cascading filters, in the order they are applied."""

    search_keywords: str = ALL
    job_location: str = ALL
    job_classification: str = ALL
    job_work_type: str = ALL

    def matches(self, before: str | None = None) -> Column:
        """Return a predicate matching all selected facets, or only those preceding `before`."""
        condition = F.lit(True)
        for facet, value in asdict(self).items():
            if facet == before:
                break
            if value != ALL:
                condition &= F.col(facet) == value
        return condition


FACETS = tuple(facet.name for facet in fields(Selection))
# Role and location define a market; the remaining facets filter within it.
MARKET, WITHIN_MARKET = FACETS[:2], FACETS[2:]

# Smaller batches of adverts do not justify the overhead of a separate task.
_ADVERTS_PER_TASK = 1_000


@dataclass(frozen=True)
class PayBand:
    """A range of annual pay."""

    low: int
    high: int
    inclusive: bool = True

    def holds(self) -> Column:
        """Return a predicate that checks whether `per_annum` is within the band."""
        comparison_op = "<=" if self.inclusive else "<"
        return F.expr(
            f"{self.low:d} {comparison_op} per_annum AND per_annum {comparison_op} {self.high:d}"
        )


# The valid band covers realistic full-time pay; the wider one only excludes obvious parsing errors.
VALID_PAY_BAND = PayBand(50_000, 500_000)
PLAUSIBLE_PAY_BAND = PayBand(0, 600_000, inclusive=False)


def filter_facets(adverts: DataFrame, selection: Selection) -> DataFrame:
    """Return adverts that exactly match a selection. Null facet values match only 'All'."""
    return adverts.where(selection.matches())


def filter_salary_band(adverts: DataFrame, band: PayBand = VALID_PAY_BAND) -> DataFrame:
    """Return adverts whose annual pay is within a band."""
    return adverts.where(band.holds())


def filter_titles(adverts: DataFrame, pattern: str) -> DataFrame:
    """Return adverts whose title contains a case-insensitive match for a regular expression."""
    return adverts.where(F.col("job_title").rlike(f"(?iu){pattern}"))


def filter_unparsed_salaries(adverts: DataFrame) -> DataFrame:
    """Return adverts with salary text from which no amount was parsed."""
    return adverts.where(f"per_annum = 0 AND job_salary != '{UNKNOWN}'")


def filter_adverts(
    adverts: DataFrame,
    selection: Selection,
    band: PayBand = VALID_PAY_BAND,
    title_pattern: str = "",
) -> DataFrame:
    """Filter adverts by facet selection, pay band and an optional title pattern."""
    filtered_df = filter_salary_band(filter_facets(adverts, selection), band)
    return filter_titles(filtered_df, title_pattern) if title_pattern else filtered_df


def facet_values(adverts: DataFrame, selection: Selection) -> DataFrame:
    """Return each facet's distinct values among adverts matching the preceding facets, in one pass."""
    facet_structs = (
        F.struct(
            F.lit(facet).alias("facet"),
            F.col(facet).alias("facet_value"),
            selection.matches(before=facet).alias("offered"),
        )
        for facet in FACETS
    )
    return (
        adverts.select(F.inline(F.array(*facet_structs)))
        .where("offered")
        .drop("offered")
        .distinct()
    )


def cube_by_facets(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """Sum measures by `keys` for every facet selection; a null facet in the output means 'All'.

    Only `facets` are rolled up into 'All'. No shuffle is needed if the input is already partitioned
    by the remaining facets.
    """
    aggregations = (F.sum(measure).alias(measure) for measure in measures)
    return _expand_grouping_sets(df, facets).groupBy(*FACETS, *keys).agg(*aggregations)


def split_markets_by_size(adverts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored adverts once for each market that holds them: those of small and of large markets.

    A null in `MARKET` is then 'All'. Adverts are far fewer than the sums made of them, so a small
    market is sent to one task, where its selections are summed and ranked with no further shuffle.
    A large one has more than a shuffle partition's share of the adverts. Its rows stay where they
    are read, to be counted there.
    """
    total = adverts.count()
    shuffle_partitions = int(
        adverts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    expanded_df = _expand_grouping_sets(adverts, MARKET)
    market_sizes_df = expanded_df.groupBy(*MARKET).count()
    # Safe to broadcast: an advert is in at most four markets, so fewer than four per partition are large.
    large_market_keys_df = F.broadcast(
        checkpoint_to_parquet(
            market_sizes_df.where(F.col("count") > total / shuffle_partitions)
        )
    )
    # Set the partition count explicitly: Spark would size tasks by input, ignoring the later fan-out.
    num_partitions = min(
        1 + total // _ADVERTS_PER_TASK, shuffle_partitions * 2 ** len(WITHIN_MARKET)
    )
    small_markets_df = anti_join(expanded_df, large_market_keys_df, MARKET).repartition(
        num_partitions, *MARKET
    )
    return small_markets_df, semi_join(expanded_df, large_market_keys_df, MARKET)


def _expand_grouping_sets(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Replicate each row for every grouping set of `facets`, with rolled-up facets set to null.

    A row with a null facet appears only in the sets that roll up that facet. Unlike Spark's
    built-in grouping sets, this preserves partitioning on the other columns.
    """
    for facet in facets:
        grouping_values = F.expr(
            f"if({facet} IS NULL, array(NULL), array({facet}, NULL))"
        )
        df = df.withColumn(facet, F.explode(grouping_values))
    return df

"""The tables maintained by the pipeline jobs, stored under a single root path."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.functions.dates import DAY_FIRST_TIME_FORMAT
from advertmill.sources.files import CSV, input_path
from advertmill.sources.folders import HadoopPath
from advertmill.sources.rejects import RejectStore
from advertmill.sources.tables import Table

TREND_KEY = ("keywords", "search_location", "search_date")
COUNT_KEY = ("search_keywords", "search_location", "scrape_date")


class Store:
    """Provides access to the pipeline's tables, each in its own directory under `root`.

    If `base_dir` is given, the tables in that data directory provide the initial contents.
    It is treated as read-only; all changes are written under `root`.
    """

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base_dir = base_dir

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of the table properties."""
        return [
            name for name, member in vars(cls).items() if isinstance(member, property)
        ]

    @property
    def jobs(self) -> Table:
        """The latest version of each advert from the search API."""
        return self._by_job_id("jobs", schemas.JOBS)

    @property
    def descriptions(self) -> Table:
        """The raw description of each advert in `jobs`."""
        return self._by_job_id("jobs_descriptions", schemas.DESCRIPTIONS)

    @property
    def processed(self) -> Table:
        """Adverts in `jobs` that have a description, enriched with tags and annual pay."""
        return self._by_job_id("jobs_processed", schemas.PROCESSED_JOBS, widens=True)

    @property
    def tags(self) -> Table:
        """The tag columns extracted from each description."""
        return self._by_job_id("jobs_tags", schemas.TAGS, widens=True)

    @property
    def trends(self) -> Table:
        """Daily vacancy counts from related searches."""
        return self._table("jobs_trends", TREND_KEY, schemas.TRENDS)

    @property
    def raw_adverts(self) -> Table:
        """Raw adverts saved by the page collector for each search; `job_id` is not unique."""
        return self._table(
            "raw_adverts", ["seq"], schemas.RAW_ADVERTS, nullable_keys=False
        )

    @property
    def page_adverts(self) -> Table:
        """The first-seen version of each advert extracted from landed detail pages."""
        return self._by_job_id("page_adverts", schemas.PAGE_ADVERTS)

    @property
    def page_descriptions(self) -> Table:
        """The normalised description of each advert in `page_adverts`."""
        return self._by_job_id("page_descriptions", schemas.DESCRIPTIONS)

    @property
    def page_processed(self) -> Table:
        """Adverts in `raw_adverts` and `page_adverts`, enriched with tags, annual pay and dates."""
        return self._by_job_id(
            "page_processed", schemas.PROCESSED_PAGE_ADVERTS, widens=True
        )

    @property
    def seen_index(self) -> Table:
        """The time at which the page collector first saw each job id."""
        return self._by_job_id("jobs_indexes", schemas.SEEN_INDEX)

    @property
    def new_ids(self) -> Table:
        """Job ids listed on results pages that were missing from `seen_index`."""
        return self._by_job_id("new_ids", schemas.NEW_IDS)

    @property
    def trend_counts(self) -> Table:
        """Daily hit counts from results pages. Data from older collectors has duplicate keys."""
        return self._table(
            "trend_counts", COUNT_KEY, schemas.TREND_COUNTS, repeated_keys=True
        )

    @property
    def cards(self) -> Table:
        """Result cards with their details, stored as CSV in the legacy card export layout."""
        day_first_csv = CSV.with_options(timestampNTZFormat=DAY_FIRST_TIME_FORMAT)
        return self._by_job_id("cards", schemas.CARDS, file_format=day_first_csv)

    @property
    def weekly_demand(self) -> Table:
        """The number of adverts per week and skill."""
        keys = ["week_start", "label"]
        return self._table(
            "weekly_skill_demand", keys, schemas.WEEKLY_DEMAND, nullable_keys=False
        )

    @property
    def archive(self) -> Table:
        """All landed responses, deduplicated by `seq`."""
        return self._table(
            "response_archive", ["seq"], schemas.RESPONSES, nullable_keys=False
        )

    @property
    def rejects(self) -> RejectStore:
        """Input records rejected by a job, with the rejection reason."""
        return RejectStore(self.spark, f"{self.root}/rejects")

    def import_tables(self, data_dir: str) -> None:
        """Import tables from a data directory, skipping those that already exist in the store."""
        source_store = Store(self.spark, self.root, base_dir=data_dir)
        for name in (
            "jobs",
            "descriptions",
            "trends",
            "raw_adverts",
            "seen_index",
            "trend_counts",
        ):
            target = getattr(self, name)
            source = getattr(source_store, name)
            if source.base and not target.exists():
                target.replace(source.read())

    def _by_job_id(self, name: str, schema: StructType, **options) -> Table:
        return self._table(name, ["job_id"], schema, nullable_keys=False, **options)

    def _table(
        self, name: str, keys: Sequence[str], schema: StructType, **options
    ) -> Table:
        base_path = input_path(self.base_dir, name) if self.base_dir else None
        if base_path and not HadoopPath(self.spark, base_path).exists():
            base_path = None
        return Table(
            self.spark, f"{self.root}/{name}", keys, schema, base=base_path, **options
        )

"""Keyed tables on plain files, with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory that a job is reading destroys it. Every
write therefore goes to a new numbered subdirectory and is committed by a new version manifest:

    jobs/00000001-full/      full snapshot
    jobs/00000002-append/    rows with new keys
    jobs/00000003-patch/     upserted rows that replace existing rows with the same key
    jobs/_versions/3         manifest of the live directories and their sizes

Write cost thus scales with the batch, not with the table or its history. Small directories are
compacted as they accumulate. Concurrent writers to the same table are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertmill.operators import merge
from advertmill.operators.sizing import prefilter_if_large
from advertmill.sources.files import PARQUET, FileFormat, create_empty_df
from advertmill.sources.folders import HadoopPath

# Above this many live directories, the newest small ones are compacted.
FOLDER_LIMIT = 32
# Patches are merged on read, so rewrite the table once they exceed this fraction of the other data.
MAX_PATCH_RATIO = 0.5

_FULL = "-full"
_APPEND = "-append"
_PATCH = "-patch"
_ZERO_PAD_WIDTH = 8

_log = logging.getLogger(__name__)


class Table:
    """A versioned table stored under `path`, with rows identified by `keys`.

    With a declared `schema`, a missing table reads as empty and the columns are fixed unless
    `widens` is set. With `widens` or no schema, new columns in a batch are added to the table.
    `base` is an existing dataset used as the initial snapshot. It is never copied or modified, so
    pass it every time the table is opened. `nullable_keys` and `repeated_keys` declare whether
    stored keys can be null or duplicated, which determines how joins on them are built.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        widens: bool = False,
        nullable_keys: bool = True,
        repeated_keys: bool = False,
        file_format: FileFormat = PARQUET,
        base: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.schema = schema
        self.widens = widens or schema is None
        self.nullable_keys = nullable_keys
        self.repeated_keys = repeated_keys
        self.file_format = file_format
        self.base = base
        self._folder = HadoopPath(spark, path)
        self._versions = HadoopPath(spark, self._folder / "_versions")

    def exists(self) -> bool:
        """Return whether the table has a base dataset or a committed write."""
        return bool(self._live_paths())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read(self._live_paths())

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Keys may be evaluated twice."""
        paths = self._live_paths()
        if not paths:
            return df
        existing_df = self._scan(paths, self.schema or df.select(*self.keys).schema)
        existing_df = prefilter_if_large(existing_df.select(*self.keys), df, self.keys)
        if self.repeated_keys:
            existing_df = existing_df.distinct()
        return merge.anti_join(df, existing_df, self.keys, self.nullable_keys)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from it. Return the written rows."""
        return self._write(df, _FULL)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return the written rows."""
        return self._add(df, _APPEND)

    def insert_new(self, batch_df: DataFrame) -> DataFrame:
        """Insert rows whose keys are not yet in the table, and return the written rows.

        The batch must have one row per key. Existing rows are kept, so the insert is idempotent.
        """
        return self.append(self.lacking(batch_df))

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch with one row per key, replacing whole rows. Return the written rows."""
        if not self.keys:
            raise ValueError(f"the table at {self.path} needs keys for an upsert")
        return self._add(batch_df, _PATCH if self.exists() else _APPEND)

    def upsert_most(self, batch_df: DataFrame, batch_keys_df: DataFrame) -> DataFrame:
        """Upsert a batch about as large as the table by merging first and writing only once.

        `batch_keys_df` holds the batch's keys, computed from a cheaper plan than `batch_df`.
        """
        if not self.exists():
            return self.append(batch_df)
        existing_df = self.read()
        unchanged_df = merge.anti_join(
            existing_df, batch_keys_df, self.keys, self.nullable_keys
        )
        written_df = self.replace(
            merge.union_batches(
                unchanged_df, merge.align_to_stored_schema(batch_df, existing_df.schema)
            )
        )
        return merge.semi_join(written_df, batch_keys_df, self.keys)

    def compact(self) -> None:
        """Rewrite the table as one directory that any reader of the format can load directly."""
        self.replace(self.read())

    def stale_paths(self) -> list[str]:
        """List directories the table no longer references. Deletion is left to a retention job."""
        live_sizes = self._live_sizes()
        data_dirs = self._folder.names("[0-9]" * _ZERO_PAD_WIDTH + "-*")
        older_dirs = (name for name in data_dirs if name < max(live_sizes, default=""))
        return [self._folder / name for name in older_dirs if name not in live_sizes]

    def _version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous; bisecting avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._versions.has(str(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _live_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each live directory, oldest first.

        Without a manifest, all completed directories from the latest full snapshot on are live.
        """
        if version := self._version():
            return json.loads(self._versions.read_text(str(version)))
        names = self._folder.completed_names()
        latest_snapshot = max(
            (name for name in names if name.endswith(_FULL)), default=""
        )
        return {
            name: self._size(self._folder / name)
            for name in names
            if name >= latest_snapshot
        }

    def _live_paths(self) -> list[str]:
        """Return the path of the latest full snapshot or the base, followed by all later writes."""
        names = self._live_sizes()
        return [*self._base_under(names), *(self._folder / name for name in names)]

    def _base_under(self, names: Collection[str]) -> list[str]:
        return (
            [self.base]
            if self.base and not any(name.endswith(_FULL) for name in names)
            else []
        )

    def _size(self, path: str) -> int:
        return HadoopPath(self.spark, path).size()

    def _read(self, paths: list[str]) -> DataFrame:
        schema = self._schema_at(paths)
        df = self._scan([path for path in paths if not path.endswith(_PATCH)], schema)
        patch_paths = [path for path in paths if path.endswith(_PATCH)]
        if not patch_paths:
            return df
        updates_df = self._scan(patch_paths, schema)
        if len(patch_paths) > 1:
            with_file_path_df = updates_df.withColumn(
                "_file", F.col("_metadata.file_path")
            )
            updates_df = merge.keep_last(with_file_path_df, self.keys, ["_file"]).drop(
                "_file"
            )
        return merge.upsert(df, updates_df, self.keys, self.nullable_keys)

    def _schema_at(self, paths: list[str]) -> StructType:
        if self.widens and paths:
            return self.file_format.reader(self.spark, None).load(paths[-1]).schema
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.schema

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.file_format.reader(self.spark, schema).load(paths)

    def _widened(self, df: DataFrame) -> DataFrame:
        """Add any missing table columns to `df`, so the latest write has the full schema."""
        if not self.widens or not (paths := self._live_paths()):
            return df
        return merge.align_to_stored_schema(df, self._schema_at(paths))

    def _add(self, df: DataFrame, kind: str) -> DataFrame:
        written_df = self._write(self._widened(df), kind)
        sizes = self._live_sizes()
        if kind == _PATCH and self._patches_outgrown(sizes):
            self.compact()
        elif len(sizes) > FOLDER_LIMIT:
            self._merge_newest(sizes)
        return written_df

    def _patches_outgrown(self, sizes: dict[str, int]) -> bool:
        patch_bytes = sum(size for name, size in sizes.items() if name.endswith(_PATCH))
        base_bytes = sum(map(self._size, self._base_under(sizes)))
        return patch_bytes > MAX_PATCH_RATIO * (
            base_bytes + sum(sizes.values()) - patch_bytes
        )

    def _merge_newest(self, sizes: dict[str, int]) -> None:
        """Compact directories, starting at the first no larger than all later ones combined.

        That directory's rows end up in one at least twice its size, which limits write
        amplification to a few rewrites per row.
        """
        names = list(sizes)
        dir_sizes = list(sizes.values())
        start_indices = (
            i for i, size in enumerate(dir_sizes) if size <= sum(dir_sizes[i + 1 :])
        )
        dirs_to_merge = names[next(start_indices, -2) :]
        kind = (
            _PATCH if any(name.endswith(_PATCH) for name in dirs_to_merge) else _APPEND
        )
        df = self._read([self._folder / name for name in dirs_to_merge])
        self._write(
            df, _FULL if dirs_to_merge[0].endswith(_FULL) else kind, dirs_to_merge
        )

    def _write(
        self, df: DataFrame, kind: str, replaced_dirs: Collection[str] = ()
    ) -> DataFrame:
        if not self.widens:
            df = df.select(*self.schema.names).to(self.schema)
        version = self._version()
        sizes = self._live_sizes()
        last_number = int(max(sizes, default="0")[:_ZERO_PAD_WIDTH])
        candidate_names = (
            f"{number:0{_ZERO_PAD_WIDTH}d}{kind}" for number in count(last_number + 1)
        )
        name = next(name for name in candidate_names if not self._folder.has(name))
        self.file_format.writer(df).mode("errorifexists").save(self._folder / name)
        written_df = self._scan([self._folder / name], df.schema)
        if kind != _FULL and written_df.isEmpty():
            self._folder.discard(name)
            _log.info("nothing to add to %s", self.path)
            return create_empty_df(self.spark, df.schema)
        manifest = {
            old: sizes[old]
            for old in sizes
            if kind != _FULL and old not in replaced_dirs
        }
        manifest[name] = self._size(self._folder / name)
        self._versions.write_text(str(version + 1), json.dumps(manifest))
        _log.info("wrote %s", self._folder / name)
        return written_df

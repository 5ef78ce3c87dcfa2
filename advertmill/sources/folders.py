"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class HadoopPath:
    """A path on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether anything matches this path, which may be a glob."""
        return bool(self._files.globStatus(self._new_path(self.path)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob relative to this directory."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def completed_names(self) -> list[str]:
        """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
        markers = self._glob(f"*/{SUCCESS_MARKER}")
        return sorted(status.getPath().getParent().getName() for status in markers)

    def files(self, suffix: str | tuple[str, ...], prefix: str = "") -> Iterator[str]:
        """Recursively yield relative paths with this suffix and prefix, including hidden files."""
        pending_dirs = [""]
        while pending_dirs:
            parent = pending_dirs.pop()
            statuses = self._files.listStatus(self._new_path(self / parent))
            for index, name in enumerate(self._names_of(statuses)):
                path = parent + name
                if path.startswith(prefix) and path.endswith(suffix):
                    yield path
                elif (
                    path.startswith(prefix[: len(path)])
                    and statuses[index].isDirectory()
                ):
                    pending_dirs.append(f"{path}/")

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._new_path(self.path)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent directories. Fails if the file exists."""
        self._files.create(self._new_path(self / name), False).close()

    def has(self, name: str) -> bool:
        """Return whether an entry with this exact name exists, without listing the directory."""
        return self._files.exists(self._new_path(self / name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._new_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file. Fails if the file exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._new_path(self / temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry within this directory. Fails if the destination exists."""
        old_path = self._new_path(self / old_name)
        new_path = self._new_path(self / new_name)
        if self._files.exists(new_path):
            raise FileExistsError(self / new_name)
        if not self._files.rename(old_path, new_path):
            raise OSError(f"could not rename {self / old_name} to {self / new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on one that the caller has just created."""
        self._files.delete(self._new_path(self / name), True)

    def _glob(self, pattern: str) -> list:
        return list(self._files.globStatus(self._new_path(self / pattern)) or [])

    def _names_of(self, statuses) -> list[str]:
        """Return one directory's entry names, fetched in bulk to avoid a JVM call per entry."""
        if not len(statuses):
            return []
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = getattr(
            self._java, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]

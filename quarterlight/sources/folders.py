"""Directory helpers and versioned outputs for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Force Spark to write the _SUCCESS marker, regardless of the cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-.+)?")


class Folder:
    """A Hadoop path wrapper with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for non-Spark readers and writers."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()


class VersionedOutput:
    """An output stored as numbered version directories: ``v000001``, ``v000002`` and so on.

    Spark's overwrite mode deletes the old files before the new ones exist, so an interrupted job
    would leave readers with no data. A version is committed only once it has a ``_SUCCESS``
    marker; until then readers see the previous version. Assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self._made_here: list[Folder] = []

    def _numbered(self) -> list[tuple[int, str]]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, self._root.names()))
        return sorted(((int(match[1]), match[0]) for match in matches), reverse=True)

    def finished(self) -> Iterator[Folder]:
        """Iterate over the committed versions, newest first."""
        versions = (self._root / name for _, name in self._numbered())
        return (version for version in versions if (version / "_SUCCESS").exists())

    def newest(self) -> Folder | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def current(self) -> Folder:
        """Return the latest committed version, or raise ``FileNotFoundError`` if none exists."""
        latest = self.newest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published to {self._root.path}.")
        return latest

    def label(self) -> str:
        """Return the latest committed version's label, or "" if there is no version or label."""
        latest = self.newest()
        return latest.path.rpartition("/")[2].partition("-")[2] if latest else ""

    def is_at(self, label: str) -> bool:
        """Return whether the latest committed version was written with ``label``."""
        latest = self.newest()
        return latest is not None and latest.path.endswith(f"-{label}")

    def begin(self, label: str | None = None) -> Folder:
        """Allocate an unused directory path for the next version."""
        next_number = max((number for number, _ in self._numbered()), default=0) + 1
        version = self._root / (
            f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}"
        )
        self._made_here.append(version)
        return version

    def discard_own(self, active_paths: set[str]) -> None:
        """Delete the versions allocated by this instance, except those in ``active_paths``.

        Versions from earlier runs are never deleted; that is left to the storage retention policy.
        """
        for version in [
            folder for folder in self._made_here if folder.path not in active_paths
        ]:
            version._file_system.delete(version._hadoop_path, True)
            self._made_here.remove(version)

"""Directory utilities and crash-safe state for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def has(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches a glob pattern."""
        return self.last(pattern) is not None

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename an entry. The destination must not exist."""
        if not self._files.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"cannot create {self._text}/{new_name}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists() and not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self._text}")

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Create the entry ``name`` with ``write_fn`` if it does not exist, and return its path.

        The entry is written to a hidden staging path and then renamed, so a failed run leaves no partial entry.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        if not self._files.exists(self._path.suffix(f"/{name}")):
            write_fn(f"{self._text}/{staging_name}")
            self.rename(staging_name, name)
        return f"{self._text}/{name}"

    def add_temporary(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted on application exit, and return its path."""
        name = f"/{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._path.suffix(name)
        if not self._files.mkdirs(temp_dir):
            raise OSError(f"cannot create a folder in {self._text}")
        self._files.deleteOnExit(temp_dir)
        return self._text + name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, empty subdirectory and delete it when the context exits."""
        path = self.add_temporary(prefix)
        try:
            yield path
        finally:
            temp_dir = self._path.suffix(path.removeprefix(self._text))
            self._files.delete(temp_dir, True)
            self._files.cancelDeleteOnExit(temp_dir)


class AtomicCounter:
    """A counter stored as the name of a directory's only entry, so each update is an atomic rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = HadoopDirectory(spark, path)

    def read(self, default: int) -> int:
        """Return the current value, or ``default`` if none has been written."""
        return int(self._folder.last("[0-9]*") or default)

    def write(self, value: int) -> None:
        """Set the counter to ``value``, which must be non-negative."""
        current = self._folder.last("[0-9]*")
        if current is None:
            HadoopDirectory(self._spark, f"{self._path}/{value}").create()
        elif current != str(value):
            self._folder.rename(current, str(value))


class WriteAheadLog:
    """Makes a multi-step change recoverable by logging it in full before applying it.

    ``apply_entry`` receives the path of a log entry and must be idempotent. Each run deletes the entry it
    wrote. An entry recovered from a crashed run remains as ``_done-*`` and is never read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path.rstrip("/")
        self._folder = HadoopDirectory(spark, path)

    @staticmethod
    def id_of(entry: str) -> str:
        """Extract the unique ID from a log entry's path."""
        return entry.rpartition("-")[2]

    def pending(self) -> str | None:
        """Return the path of the pending log entry, if any."""
        name = self._folder.last("_pending-*")
        return name and f"{self._path}/{name}"

    def resume(self, apply_entry: Callable[[str], None]) -> None:
        """Apply the pending log entry, if any, and mark it done."""
        if entry := self.pending():
            apply_entry(entry)
            self._folder.rename(
                f"_pending-{self.id_of(entry)}", f"_done-{self.id_of(entry)}"
            )

    def run(
        self, write_entry: Callable[[str], None], apply_entry: Callable[[str], None]
    ) -> None:
        """Recover any pending change, log a new one to an empty directory with ``write_entry``, then apply it."""
        self.resume(apply_entry)
        # Recovery ignores _done entries, so the prefix is safe for both partially written and completed ones.
        with self._folder.temporary("_done") as entry:
            write_entry(entry)
            self._folder.rename(
                f"_done-{self.id_of(entry)}", f"_pending-{self.id_of(entry)}"
            )
            self.resume(apply_entry)

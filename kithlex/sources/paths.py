"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
HIDDEN_PREFIXES = ("_", ".")


def literal(path: str) -> str:
    """Escape glob characters in ``path``. Spark's readers expand globs, while its writers take literal paths."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class SharedPath:
    """A fully qualified Hadoop path, with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[1]

    def hidden_sibling(self, label: str, suffix: str | None = None) -> SharedPath:
        """Return a sibling path that readers of the parent directory skip. ``suffix`` defaults to a new UUID."""
        return SharedPath(
            self._spark, self._sibling_stem(label) + (suffix or uuid.uuid4().hex)
        )

    def sibling_marks(self, label: str) -> set[str]:
        """Return the suffixes of the existing hidden siblings with this label."""
        prefix = self._sibling_stem(label)
        return {
            str(sibling).removeprefix(prefix)
            for sibling in SharedPath(self._spark, f"{literal(prefix)}*").matches()
        }

    def _sibling_stem(self, label: str) -> str:
        parent = self._text.rsplit("/", 1)[0]
        return f"{parent}/_{self.name}.{label}-"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed job."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        if not self.is_complete():
            (self / SUCCESS_MARKER).write_text("")

    def contains(self, other: SharedPath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self._text.rstrip('/')}/")

    def matches(self) -> list[SharedPath]:
        """Expand this path as a glob and return the matching paths."""
        statuses = self._fs.globStatus(self._path) or []
        return [
            SharedPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def rename(self, target: SharedPath) -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only for intermediate data that the caller has just written."""
        self._fs.delete(self._path, True)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import contextlib
import os
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


def file_fingerprint() -> Column:
    """Return a hash of the path, size and modification time of each row's source file."""
    columns = (
        f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
    )
    return expr(f"xxhash64({', '.join(columns)})")


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._path_class(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self.file_system.getContentSummary(self.path).getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self.file_system.makeQualified(self.path).depth()

    def holds(self, name: str) -> bool:
        return self.file_system.exists(self._path_class(self.path, name))

    def find(self, pattern: str) -> list[str]:
        """Return paths matching a glob. The pattern and results are relative to this folder."""
        matches = (
            self.file_system.globStatus(self._path_class(self.path, pattern)) or []
        )
        split_paths = (match.getPath().toString().split("/") for match in matches)
        return ["/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths]

    def last_name(self, pattern: str) -> str:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        sorted_matches = self.file_system.globStatus(
            self._path_class(self.path, pattern)
        )
        return sorted_matches[len(sorted_matches) - 1].getPath().getName()

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._path_class(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file in this folder. Return False if it already exists."""
        temp_path = self._path_class(self.path, f"draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_published = self._claim(temp_path, self._path_class(self.path, name))
        self.file_system.delete(temp_path, False)
        return is_published

    def _claim(self, source, target) -> bool:
        """Link or rename `source` to `target`, unless `target` already exists.

        Local file systems use a hard link, since a rename could overwrite the target.
        """
        if self.file_system.getUri().getScheme() == "file":
            paths = (
                self.file_system.makeQualified(p).toUri().getPath()
                for p in (source, target)
            )
            # Fall back to the check below if the target exists or hard links are unsupported.
            with contextlib.suppress(OSError):
                os.link(*paths)
                return True
        return not self.file_system.exists(target) and self.file_system.rename(
            source, target
        )

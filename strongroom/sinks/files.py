"""File listings and small JSON log entries, using the same Hadoop file systems as Spark."""

from __future__ import annotations

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from strongroom.session import make_unique_name


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified the same table concurrently."""


class Files:
    """Wrapper for the Hadoop file system (local, HDFS or object store) of a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(hadoop_conf)
        self._last_notes: dict[str, tuple[int, str]] = {}
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size of a folder in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob in a folder, or ``[]`` if it does not exist."""
        return [status.getPath().getName() for status in self._matches(folder, pattern)]

    def last_note(self, folder: str) -> tuple[int, dict[str, Any] | None]:
        """Return the version and content of the latest log entry in a folder, or ``(0, None)``.

        Once an entry is cached, the folder is listed again only if the next version exists.
        """
        version, json_text = self._last_notes.get(folder, (0, "null"))
        if not version or self._fs.exists(self._note_path(folder, version + 1)):
            version, json_text = self._last_notes[folder] = self._read_last_note(folder)
        return version, json.loads(json_text)

    def add_note(self, folder: str, version: int, entry: dict[str, Any]) -> None:
        """Atomically write a versioned JSON log entry without overwriting an existing one."""
        temp_path = self._path(f"{folder}/{make_unique_name('_draft')}")
        json_text = json.dumps(entry)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json_text.encode())
        final_path = self._note_path(folder, version)
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise ConcurrentWriteError(
                f"another writer added note {version} to {folder}"
            )
        self._last_notes[folder] = version, json_text

    def _note_path(self, folder: str, version: int) -> Any:
        return self._path(f"{folder}/{version:010d}.json")

    def _read_last_note(self, folder: str) -> tuple[int, str]:
        statuses = self._matches(folder, "[0-9]*.json")
        if not statuses:
            return 0, "null"
        path = statuses[len(statuses) - 1].getPath()
        with closing(self._fs.open(path)) as stream:
            return (
                int(path.getName().removesuffix(".json")),
                stream.readAllBytes().decode(),
            )

    def _matches(self, folder: str, pattern: str) -> Any:
        """Return the Hadoop ``FileStatus`` of each matching path, sorted by name."""
        return self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)

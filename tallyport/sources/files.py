"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def unused_name(label: str) -> str:
    """Generate a unique name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex}"


def escape_glob_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, escaping glob characters so Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{name}")


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder; ``modified_at`` is a naive datetime in UTC."""

    name: str
    is_folder: bool
    modified_at: datetime


class Folder:
    """A folder given by path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _list(self, name: str) -> Iterable:
        folder = self._child(name)
        return self._files.listStatus(folder) if self._files.exists(folder) else []

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of the folder or of its child ``name``."""
        return self._files.makeQualified(self._child(name)).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._list(subfolder))

    def entries(self, subfolder: str = "") -> Iterator[FileEntry]:
        """Yield the folder's entries in arbitrary order, skipping those Spark treats as hidden."""
        for status in self._list(subfolder):
            name = status.getPath().getName()
            millis = status.getModificationTime()
            if not name.startswith(("_", ".")):
                yield FileEntry(
                    name, status.isDirectory(), _EPOCH + timedelta(milliseconds=millis)
                )

    def scanned_entry(self) -> Column:
        """Return a column naming the top-level file or subfolder that each row was read from."""
        entry_uri = F.substring_index(
            "_metadata.file_path", "/", self.uri().count("/") + 2
        )
        encoded = F.substring_index(entry_uri, "/", -1)
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._files.exists(self._child(name))

    def first_line(self, name: str) -> str | None:
        """Return the first line of a UTF-8 file, or ``None`` if the file is empty."""
        java_io = self._jvm.java.io
        stream = self._files.open(self._child(name))
        try:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this folder to ``target``, which must not already exist."""
        if self._files.exists(target._root) or not self._files.rename(
            self._root, target._root
        ):
            raise OSError(f"{self.path} could not be moved to {target.path}.")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``. No other folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = unused_name(label)
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately instead of at process exit."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

"""Access file metadata and small control files on any storage available to the Spark session.

Uses the Hadoop FileSystem API, so paths and credentials work exactly as they do for
``spark.read``.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

EPOCH = datetime(1970, 1, 1)


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def build_files_glob(folder: str, names: Sequence[str]) -> str:
    """Build a glob that matches exactly the named files in ``folder``, without listing it."""
    # Hadoop expands alternatives that contain a slash into plain paths and unescapes them once.
    # Spark ignores hidden files, so a hidden placeholder name represents an empty file list.
    alternatives = (
        re.sub(r"[\\,{}]", r"\\\g<0>", escape_glob(n)) for n in names or [".none"]
    )
    return (
        escape_glob(folder) + "{" + ",".join(f"/{name}" for name in alternatives) + "}"
    )


class Folder:
    """A folder that may not exist yet. Entry names are relative to it and may contain ``/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        root = self._new_path(path)
        self.file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # The local file system's checksum layer cannot handle file names that contain a colon.
        is_local = self.file_system.getUri().getScheme() == "file"
        self.raw_file_system = (
            self.file_system.getRawFileSystem() if is_local else self.file_system
        )
        self.uri = self.file_system.makeQualified(root).toString().rstrip("/")

    def hadoop_path(self, name: str = ""):
        """Return the Hadoop ``Path`` of an entry, or of the folder itself by default."""
        return self._new_path(join_path(self.uri, name))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the folder itself by default, exists."""
        return self.file_system.exists(self.hadoop_path(name))

    def entry_count(self) -> int:
        """Count the files and folders directly inside this folder."""
        return (
            len(self.file_system.listStatus(self.hadoop_path())) if self.exists() else 0
        )

    def size_bytes(self) -> int:
        """Return the total size of all files under the folder, which must exist."""
        return self.file_system.getContentSummary(self.hadoop_path()).getLength()

    def entries(
        self, prefix: str = ""
    ) -> Iterator[tuple[str, int | None, datetime | None]]:
        """Yield the name, size and UTC modification time of each direct child of ``prefix``.

        Empty and hidden files are included. Folder names end in ``/``, and their size and
        modification time are ``None``.
        """
        for status in self.file_system.listStatus(self.hadoop_path(prefix)):
            name = prefix + status.getPath().getName()
            if status.isFile():
                since_epoch = timedelta(milliseconds=status.getModificationTime())
                yield name, status.getLen(), EPOCH + since_epoch
            else:
                yield f"{name}/", None, None

    def first_line(self, name: str) -> str:
        """Read the complete first line of a UTF-8 file."""
        line = self._hadoop.io.Text()
        with closing(self.raw_file_system.open(self.hadoop_path(name))) as stream:
            self._hadoop.util.LineReader(stream).readLine(line)
        return line.toString()

    def copy(self, names: Sequence[str], target: "Folder", target_name: str) -> None:
        """Concatenate the named files into a single file in ``target``."""
        with closing(
            target.raw_file_system.create(target.hadoop_path(target_name), True)
        ) as output:
            for name in names:
                with closing(
                    self.raw_file_system.open(self.hadoop_path(name))
                ) as stream:
                    self._hadoop.io.IOUtils.copyBytes(stream, output, 1 << 16)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        self.file_system.mkdirs(target.hadoop_path().getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path(), target.hadoop_path()
        ):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def create(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path(name), False)) as stream:
            stream.write(bytearray(text, "utf-8"))

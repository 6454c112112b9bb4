"""List folders, read first lines and copy files on executors instead of the driver.

Executors access storage through PyArrow file systems. If PyArrow has no access, for example when
only Hadoop has the credentials, the operations fall back to Hadoop on the driver with the same
results.
"""

import io
import shutil
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.filesystem import EPOCH, Folder
from tillhouse.storage.workspace import create_local_dataframe

# Pickle this module by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TaskFolder:
    """A serializable counterpart of ``Folder`` for use in Spark tasks."""

    file_system: fs.FileSystem
    path: str

    def entries(
        self, prefix: str = ""
    ) -> Iterator[tuple[str, int | None, datetime | None]]:
        """Yield the name, size and modification time of each direct child of ``prefix``.

        Size and modification time are ``None`` for folders.
        """
        selector = fs.FileSelector(f"{self.path}/{prefix}".rstrip("/"))
        for info in self.file_system.get_file_info(selector):
            if info.is_file:
                since_epoch = timedelta(milliseconds=info.mtime_ns // 1_000_000)
                yield prefix + info.base_name, info.size, EPOCH + since_epoch
            elif info.type == fs.FileType.Directory:
                yield f"{prefix}{info.base_name}/", None, None

    def first_line(self, name: str) -> str:
        """Read the complete first line of a UTF-8 file."""
        stream = self.file_system.open_input_stream(
            f"{self.path}/{name}", compression=None
        )
        with io.TextIOWrapper(stream, "utf-8", "replace") as reader:
            return reader.readline().rstrip("\n")

    def copy(
        self, names: Iterable[str], target: "TaskFolder", target_name: str
    ) -> None:
        """Concatenate the named files into a single file in ``target``."""
        with target.file_system.open_output_stream(
            f"{target.path}/{target_name}", None
        ) as output:
            for name in names:
                with self.file_system.open_input_stream(
                    f"{self.path}/{name}", None
                ) as stream:
                    shutil.copyfileobj(stream, output)


def flat_map_rows(
    df: DataFrame,
    folders: list[Folder],
    func: Callable[..., Iterable[tuple]],
    schema: StructType,
    in_tasks: bool = True,
) -> DataFrame:
    """Call ``func(*folders, *row)`` for each row of ``df`` and flatten the results.

    The folders must exist. ``func`` must not reference this library, which may not be installed
    on executors.
    """
    task_folders = [_for_tasks(folder) if in_tasks else None for folder in folders]
    if None in task_folders:
        results = (result for row in df.collect() for result in func(*folders, *row))
        return create_local_dataframe(df.sparkSession, results, schema)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        results = (result for row in input_rows for result in func(*task_folders, *row))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _for_tasks(folder: Folder) -> TaskFolder | None:
    uri = quote(folder.uri, safe="/:@").replace("s3a://", "s3://", 1)
    try:
        file_system, path = fs.FileSystem.from_uri(uri)
        is_directory = file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return None
    return TaskFolder(file_system, path) if is_directory else None

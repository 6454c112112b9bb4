"""Validate the source files in the landing folder and read them with the declared schema."""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import column
from tillhouse.functions.names import name_match_key
from tillhouse.operators.cleaning import add_lineage
from tillhouse.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_TYPES,
    LANDING_SCHEMA,
    LANDING_TYPES,
    TEXT,
    build_schema,
    with_column,
)
from tillhouse.sources.delimited import STANDARD_DIALECT, Dialect, apply_types
from tillhouse.sources.file_set import FileSet, Scan, batch_scan
from tillhouse.sources.files import LISTING_SCHEMA, list_files
from tillhouse.storage.file_tasks import flat_map_rows
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.workspace import create_local_dataframe, materialize

log = logging.getLogger(__name__)

STANDARD_HEADER = STANDARD_DIALECT.sep.join(LANDING_TYPES)
# Flat folders with up to this many entries are inspected on the driver, which is faster than a job.
MAX_CENTRAL_ENTRIES = 128

_COLUMN_BY_NORMALIZED_NAME = {name_match_key(name): name for name in BUSINESS_COLUMNS}
_HEADERS_SCHEMA = with_column(LISTING_SCHEMA, "header_line", TEXT)


class NoSourceError(RuntimeError):
    """Required files are missing from the landing folder, so the job must not modify its tables."""


@dataclass(frozen=True)
class LoadOptions:
    """File format options for a source.

    ``time_formats`` are Spark datetime patterns accepted in addition to the standard one. If
    ``byte_order_mark`` is set, the header may start with a BOM.
    """

    dialect: Dialect = STANDARD_DIALECT
    time_formats: tuple[str, ...] = ()
    byte_order_mark: bool = False

    @property
    def header(self) -> str:
        """The header line that a file must have to be loaded."""
        return self.dialect.sep.join(LANDING_TYPES)

    def typed_lines(self, files: FileSet, scan: Scan = batch_scan) -> DataFrame:
        """Read loadable ``files`` with the declared types, plus ``_source_file``."""
        fields = files.fields(LANDING_SCHEMA.names, self.dialect, scan)
        return apply_types(fields, time_formats=self.time_formats)


@dataclass(frozen=True)
class SourceFiles:
    """Validated ``.csv`` files. ``checked`` lists them, with a ``problem`` for each invalid one."""

    folder: Folder
    checked: DataFrame
    options: LoadOptions

    @property
    def loadable(self) -> DataFrame:
        """Name, size and modification time of the files that can be loaded."""
        return self.checked.filter("problem IS NULL").select(*LISTING_SCHEMA.names)

    @cached_property
    def names(self) -> list[str]:
        """Sorted names of the loadable files. Spark's readers need only these on the driver."""
        return sorted(name for (name,) in self.loadable.select("file_name").collect())

    @cached_property
    def files(self) -> FileSet:
        """The loadable files, ready to be read."""
        return FileSet.of(self.folder, self.names)

    @cached_property
    def skipped(self) -> dict[str, str]:
        """The reason each invalid file was skipped, keyed by file name."""
        return dict(self.checked.select("file_name", "problem").dropna().collect())

    def read(self) -> DataFrame:
        """Read the loadable files with their header names and declared types, without cleaning."""
        return self.options.typed_lines(self.files).drop("_source_file")

    def read_with_lineage(self, run_time: datetime) -> DataFrame:
        """Read the loadable files as bronze rows, including lineage columns."""
        return with_lineage(self.options.typed_lines(self.files), run_time)


def with_lineage(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Convert typed lines with a ``_source_file`` column to bronze rows by adding lineage."""
    renamed = lines.withColumnRenamed("_source_file", "_file")
    return add_lineage(renamed, run_time, F.col("_file")).drop("_file")


def validate_source_files(
    spark: SparkSession,
    landing_dir: str,
    options: LoadOptions = LoadOptions(),
    subset: DataFrame | None = None,
) -> SourceFiles:
    """Check that top-level ``.csv`` files in ``landing_dir`` have content and the expected header.

    Only the first line of each file is read. Pass ``subset``, a filtered result of
    ``list_source_files``, to validate only those files.
    """
    folder = Folder(spark, landing_dir)
    files = list_source_files(spark, landing_dir) if subset is None else subset
    header = F.col("header_line")
    bom_prefixes = ("", "\N{BYTE ORDER MARK}") if options.byte_order_mark else ("",)
    error = F.when(header.isNull(), "empty file").when(
        ~header.isin(*(prefix + options.header for prefix in bom_prefixes)),
        F.concat(F.lit("unexpected header: "), header),
    )
    headers = _read_headers(folder, files, _is_large_folder(folder))
    sources = SourceFiles(folder, headers.withColumn("problem", error), options)
    _log_skipped_files(sources.skipped)
    return sources


def list_source_files(
    spark: SparkSession, landing_dir: str, recursive: bool = False
) -> DataFrame:
    """List the name, size and modification time of the ``.csv`` files in ``landing_dir``.

    No file is opened. A missing folder raises an error rather than returning an empty listing.
    """
    folder = Folder(spark, landing_dir)
    if not folder.exists():
        raise FileNotFoundError(f"No landing folder at {folder.uri}")
    files = list_files(
        folder, recursive, in_tasks=recursive or _is_large_folder(folder)
    )
    return files.filter(F.col("file_name").endswith(".csv"))


def read_csv_dialects(
    spark: SparkSession,
    landing_dir: str,
    dialects: Mapping[str, Dialect] | None = None,
    default: Dialect = STANDARD_DIALECT,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the business columns and ``_source_file`` of all ``.csv`` files, and skipped files.

    Subfolders are included, and ``dialects`` maps file names to dialects. Header matching ignores
    order, case and separators. Unknown columns are ignored and missing columns are null. A file
    is skipped if two header names map to the same column or none is recognized. Files with the
    same dialect and header share a scan.
    """
    folder = Folder(spark, landing_dir)
    headers = _read_headers(
        folder, list_source_files(spark, landing_dir, recursive=True)
    )
    file_groups, skipped = defaultdict(list), {}
    for header, names in (
        headers.groupBy("header_line").agg(F.collect_list("file_name")).collect()
    ):
        for name in names:
            file_groups[(dialects or {}).get(name, default), header].append(name)

    # Start from an empty scan with the full schema, so the result always has every column.
    fields = _read_file_group(FileSet.of(folder, []), STANDARD_DIALECT, STANDARD_HEADER)
    for (dialect, header), names in file_groups.items():
        error = (
            "empty file"
            if header is None
            else _get_header_error(dialect.split_header(header))
        )
        if error:
            skipped |= dict.fromkeys(names, error)
        else:
            group_df = _read_file_group(FileSet.of(folder, names), dialect, header)
            fields = fields.unionByName(group_df, allowMissingColumns=True)
    _log_skipped_files(skipped)
    return apply_types(fields, build_schema(BUSINESS_TYPES)), skipped


def read_files_and_raw_lines(
    spark: SparkSession,
    landing_dir: str,
    dialects: Mapping[str, Dialect] | None = None,
    default: Dialect = STANDARD_DIALECT,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``.csv`` files under ``landing_dir`` and their raw lines, for quality checks."""
    folder = Folder(spark, landing_dir)
    non_empty_files = list_source_files(spark, landing_dir, recursive=True).filter(
        "size_bytes > 0"
    )
    separator_rows = [(name, dialect.sep) for name, dialect in (dialects or {}).items()]
    separators = create_local_dataframe(
        spark, separator_rows, build_schema({"file_name": TEXT, "field_sep": TEXT})
    )
    files = (
        _read_headers(folder, non_empty_files)
        .join(separators, "file_name", "left")
        .fillna({"field_sep": default.sep})
        .withColumn("file_id", F.col("file_name"))
    )
    names = [name for (name,) in non_empty_files.select("file_name").collect()]
    lines = FileSet.of(folder, names).raw_lines(STANDARD_HEADER)
    return files, lines.withColumnRenamed("_source_file", "file_id")


def _resolve_business_column(name: str) -> str | None:
    return _COLUMN_BY_NORMALIZED_NAME.get(name_match_key(name))


def _get_header_error(names: Sequence[str]) -> str | None:
    match_counts = Counter(filter(None, map(_resolve_business_column, names)))
    if colliding := [
        name for name in names if match_counts[_resolve_business_column(name)] > 1
    ]:
        return f"colliding columns: {', '.join(colliding)}"
    return None if match_counts else "no known column"


def _read_file_group(files: FileSet, dialect: Dialect, header: str) -> DataFrame:
    """Read the available business columns as strings from files sharing a dialect and header."""
    names = dialect.split_header(header)
    column_map = {
        name: target for name in names if (target := _resolve_business_column(name))
    }
    column_names = [
        name if name in column_map else f"_unused_{i}" for i, name in enumerate(names)
    ]
    business_columns = (
        column(name).alias(target) for name, target in column_map.items()
    )
    return files.fields(column_names, dialect).select(*business_columns, "_source_file")


def _read_headers(folder: Folder, files: DataFrame, in_tasks: bool = True) -> DataFrame:
    """Add ``header_line``, which is null for an empty file."""

    def read_header(source, name: str, size_bytes: int, modified_at: datetime):
        yield name, size_bytes, modified_at, (
            source.first_line(name) if size_bytes else None
        )

    files = files.select(*LISTING_SCHEMA.names)
    if not in_tasks:
        return flat_map_rows(
            files, [folder], read_header, _HEADERS_SCHEMA, in_tasks=False
        )
    repartitioned = files.repartition(folder.spark.sparkContext.defaultParallelism)
    return materialize(
        flat_map_rows(repartitioned, [folder], read_header, _HEADERS_SCHEMA)
    )


def _is_large_folder(folder: Folder) -> bool:
    return folder.entry_count() > MAX_CENTRAL_ENTRIES


def _log_skipped_files(skipped: Mapping[str, str]) -> None:
    for name, reason in sorted(skipped.items()):
        log.warning("Skipped %s: %s", name, reason)

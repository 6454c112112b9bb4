"""Compact a table's small files into fewer, larger files."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import INT, TEXT, build_schema
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.table import Table, Write
from tillhouse.storage.workspace import create_local_dataframe

ROWS_PER_FILE = 10_000_000
# Each file group adds a separate scan, so cap the number of groups to keep query planning fast.
MAX_BUNDLES = 128
_FILE_PATH_COLUMN = "_metadata.file_path"
_TASKS_SCHEMA = build_schema({"_partition": TEXT, "_first_task": INT, "_tasks": INT})


def compact_table(
    source: Table,
    target: Table,
    rows_per_file: int = ROWS_PER_FILE,
    run_time: datetime | None = None,
) -> Write:
    """Write the rows of ``source`` to ``target`` in files of at most ``rows_per_file`` rows.

    Each partition gets one task per output file, so parallelism scales with partition size.
    Partitions whose input files can be grouped without splitting are coalesced; only the
    remaining partitions are shuffled. The source table is not modified.
    """
    _require_disjoint_paths(source, target)
    source_df = source.read()
    partition_col = target.partition_name()
    file_row_counts: dict[str, Counter[str]] = defaultdict(Counter)
    for name, path, row_count in (
        source_df.groupBy(partition_col, _FILE_PATH_COLUMN).count().collect()
    ):
        file_row_counts[name][path] = row_count
    same_partitioning = source.partition_by == target.partition_by
    file_groups = (
        _plan_file_groups(file_row_counts, rows_per_file) if same_partitioning else {}
    )

    output_dfs = []
    for name, groups in file_groups.items():
        for paths in groups:
            in_group = (
                F.col(_FILE_PATH_COLUMN).isin(paths) if len(groups) > 1 else F.lit(True)
            )
            output_dfs.append(
                source_df.filter((partition_col == name) & in_group).coalesce(1)
            )
    if shuffle_sizes := {
        name: counts.total()
        for name, counts in file_row_counts.items()
        if name not in file_groups
    }:
        output_dfs.append(
            _repartition_for_output(source, partition_col, shuffle_sizes, rows_per_file)
        )
    # Start from an empty DataFrame: Spark runs a union of only single-partition inputs as one task.
    empty_df = (
        source.spark.range(0)
        .select()
        .unionByName(source_df.limit(0), allowMissingColumns=True)
    )
    compacted_df = reduce(DataFrame.unionByName, output_dfs, empty_df)
    return target.overwrite(
        compacted_df,
        run_time,
        operation="COMPACT",
        rebalance=False,
        maxRecordsPerFile=rows_per_file,
    )


def count_files_per_partition(table: Table) -> DataFrame:
    """Return the partition columns and ``files``, the number of data files in each partition."""
    file_count = F.count_distinct("_metadata.file_path").alias("files")
    return table.read().groupBy(*table.partition_by).agg(file_count)


def _plan_file_groups(
    file_row_counts: Mapping[str, Counter[str]], rows_per_file: int
) -> dict[str, list[list[str]]]:
    """Bin-pack input files into one group per output file, largest partitions first.

    Partitions that would require splitting a file or exceeding ``MAX_BUNDLES`` are skipped.
    """
    file_groups, remaining_groups = {}, MAX_BUNDLES
    for name, row_counts in sorted(
        file_row_counts.items(), key=lambda entry: -entry[1].total()
    ):
        num_files = _estimate_file_count(row_counts.total(), rows_per_file)
        if num_files > remaining_groups:
            continue
        groups = [[] for _ in range(num_files)]
        group_sizes = [0] * num_files
        for path, row_count in row_counts.most_common():
            smallest_index = group_sizes.index(min(group_sizes))
            groups[smallest_index].append(path)
            group_sizes[smallest_index] += row_count
        if max(group_sizes) <= rows_per_file:
            file_groups[name], remaining_groups = groups, remaining_groups - num_files
    return file_groups


def _repartition_for_output(
    source: Table,
    partition_col: Column,
    partition_sizes: Mapping[str, int],
    rows_per_file: int,
) -> DataFrame:
    """Shuffle the partitions in ``partition_sizes`` into one task per output file."""
    file_counts = [
        _estimate_file_count(row_count, rows_per_file)
        for row_count in partition_sizes.values()
    ]
    tasks_df = create_local_dataframe(
        source.spark,
        zip(partition_sizes, accumulate([0, *file_counts]), file_counts),
        _TASKS_SCHEMA,
    )

    # Hash the row's file position where available, so duplicate rows are also spread evenly.
    row_key = "_metadata.row_index" if source.format == "parquet" else "*"
    return (
        source.read()
        .filter(partition_col.isin(*partition_sizes))
        .withColumns(
            {
                "_lot": F.xxhash64(_FILE_PATH_COLUMN, row_key),
                "_partition": partition_col,
            }
        )
        .join(F.broadcast(tasks_df), "_partition")
        .repartitionById(
            sum(file_counts), F.expr("_first_task + int(pmod(_lot, _tasks))")
        )
        .drop("_lot", *_TASKS_SCHEMA.names)
    )


def _estimate_file_count(row_count: int, rows_per_file: int) -> int:
    """Estimate a partition's output file count, with headroom for uneven hash distribution."""
    target_rows = max(rows_per_file - 4 * math.sqrt(rows_per_file), 0.8 * rows_per_file)
    return 1 if row_count <= rows_per_file else math.ceil(row_count / target_rows)


def _require_disjoint_paths(source: Table, target: Table) -> None:
    outer_uri, inner_uri = sorted(
        Folder(table.spark, table.path).uri + "/" for table in (source, target)
    )
    if inner_uri.startswith(outer_uri):
        raise ValueError("A table must be compacted into a folder apart from its own")

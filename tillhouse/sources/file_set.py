"""Read a given set of CSV files in full, including files and lines that Spark would skip.

Spark's readers ignore files whose names start with ``_`` or ``.``, and Hadoop cannot open names
containing ``:``. Such files are copied under an alias, and their rows keep the original file name.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schema import TEXT, build_schema
from tillhouse.sources.delimited import Dialect, text_schema
from tillhouse.storage.file_tasks import flat_map_rows
from tillhouse.storage.filesystem import Folder, escape_glob, join_path
from tillhouse.storage.workspace import create_local_dataframe, new_scratch_path

# A function that reads the named files in a folder, given a format, schema and reader options.
Scan = Callable[[Folder, list[str], str, StructType | None, dict], DataFrame]

_ALIAS_PREFIX = "alias-"
# Matches non-blank lines of only spaces and control characters, which Spark's CSV reader drops.
_CONTROL_CHAR_LINE = r"\A *[\x00-\x1F][\x00-\x20]*\z"


def batch_scan(
    folder: Folder,
    names: list[str],
    file_format: str,
    schema: StructType | None,
    options: dict,
) -> DataFrame:
    """Read the named files with the batch reader."""
    paths = [escape_glob(join_path(folder.uri, name)) for name in names]
    return folder.spark.read.load(paths, file_format, schema, **options)


@dataclass(frozen=True)
class FileSet:
    """The files ``names`` under ``folder``, with any aliased copies stored in ``aliases``."""

    folder: Folder
    names: list[str]
    aliases: Folder | None

    @classmethod
    def of(
        cls, folder: Folder, names: list[str], alias_path: str | None = None
    ) -> "FileSet":
        """Create a file set, writing any aliased copies to ``alias_path`` or a scratch folder."""
        spark = folder.spark
        alias_pairs = [(name, _alias(name)) for name in names if _needs_alias(name)]
        if not alias_pairs and not alias_path:
            return cls(folder, names, None)
        aliases = Folder(spark, alias_path or new_scratch_path(spark, "aliases"))
        aliases.file_system.mkdirs(aliases.hadoop_path())
        if alias_pairs:
            schema = build_schema({"name": TEXT, "alias": TEXT})

            def copy_to_alias(source, target, name: str, alias: str):
                source.copy([name], target, alias)
                yield name, alias

            alias_df = create_local_dataframe(spark, alias_pairs, schema)
            flat_map_rows(alias_df, [folder, aliases], copy_to_alias, schema).collect()
        return cls(folder, names, aliases)

    def fields(
        self,
        column_names: Sequence[str] | None,
        dialect: Dialect,
        scan: Scan = batch_scan,
    ) -> DataFrame:
        """Read the lines after each file's header as string columns, plus ``_source_file``.

        Columns are named by ``column_names``, or else by the header. Only empty and all-space lines
        are skipped. Empty and missing fields are null, and extra fields are dropped.
        """
        unaliased = [name for name in self.names if not _needs_alias(name)]
        locations = [(self.folder, unaliased, _relative_file_path(self.folder))]
        if self.aliases:
            aliased = [_alias(name) for name in self.names if _needs_alias(name)]
            original_name = _decode_url(
                F.substr(
                    _relative_file_path(self.aliases), F.lit(len(_ALIAS_PREFIX) + 1)
                )
            )
            locations.append((self.aliases, aliased, original_name))

        dfs, options = [], dialect.options()
        for folder, names, source_file in locations:
            if not column_names and not names:
                continue
            schema = text_schema(column_names) if column_names else None
            csv_df = scan(folder, names, "csv", schema, options | {"header": True})
            lines = scan(folder, names, "text", text_schema(["value"]), {})
            control_char_lines = lines.filter(
                (F.col("value") < "!") & F.col("value").rlike(_CONTROL_CHAR_LINE)
            )
            parsed = F.inline(
                F.array(F.from_csv("value", csv_df.schema.toDDL(), options))
            )
            source_file = source_file.alias("_source_file")
            dfs += [
                csv_df.select("*", source_file),
                control_char_lines.select(parsed, source_file),
            ]
        return reduce(DataFrame.union, dfs)

    def raw_lines(self, header: str) -> DataFrame:
        """Read the data lines unparsed, as ``line_text``. Spark warns on a ``header`` mismatch."""
        # Disable quoting and use a Unicode noncharacter as the delimiter, so lines are not split.
        lines = self.fields([header], Dialect(sep="\uffff", quote=""))
        return lines.toDF("line_text", "_source_file")


def _needs_alias(name: str) -> bool:
    return ":" in name or name.rpartition("/")[2].startswith(("_", "."))


def _alias(name: str) -> str:
    return _ALIAS_PREFIX + re.sub("[%/:]", lambda match: f"%{ord(match[0]):02X}", name)


def _relative_file_path(folder: Folder) -> Column:
    return F.substr(
        _decode_url(F.col("_metadata.file_path")), F.lit(len(folder.uri) + 2)
    )


def _decode_url(url: Column) -> Column:
    # Escape "+" first: it is literal in a path, but url_decode would turn it into a space.
    decoded = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return F.when(url.contains("%"), decoded).otherwise(url)

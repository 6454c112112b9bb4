"""Infer the column types of each source file and compare them with the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions import column
from tillhouse.functions.parsing import matches_type_pattern
from tillhouse.schema import BIGINT, DOUBLE, INT, LANDING_TYPES, TEXT, TIMESTAMP_NTZ
from tillhouse.sources.landing import SourceFiles

# The types that can be inferred, narrowest first.
TYPE_NAMES = {
    INT: "int",
    BIGINT: "bigint",
    DOUBLE: "double",
    TIMESTAMP_NTZ: "timestamp",
    TEXT: "string",
}
_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(TYPE_NAMES)}


def infer_column_types(sources: SourceFiles) -> DataFrame:
    """Infer the narrowest type per file and column, and flag mismatches with the declared type.

    All files share one scan, whereas Spark's schema inference would need a job per file. A column
    with no values is inferred as string.
    """
    names = list(LANDING_TYPES)
    type_masks = F.array(
        *(F.bit_and(_compatible_type_mask(column(name))) for name in names)
    )
    # With no files, there is no header to read the column names from.
    fallback_names = None if sources.names else names
    fields = sources.files.fields(fallback_names, sources.options.dialect)
    masks_by_file = fields.groupBy(F.col("_source_file").alias("file_name")).agg(
        type_masks.alias("fitting")
    )
    files = sources.loadable.select("file_name")

    index = F.col("index")
    inferred = F.coalesce(
        *(
            F.when(F.expr(f"fitting[index] & {_TYPE_BITS[t]} > 0"), n)
            for t, n in TYPE_NAMES.items()
        ),
        F.lit(TYPE_NAMES[TEXT]),
    )
    declared = F.lit([TYPE_NAMES[data_type] for data_type in LANDING_TYPES.values()])[
        index
    ]
    return (
        files.join(masks_by_file, "file_name", "left")
        .select("*", F.posexplode(F.lit(names)).alias("index", "column_name"))
        .select(
            "file_name",
            (index + 1).alias("position"),
            "column_name",
            inferred.alias("inferred_type"),
            declared.alias("declared_type"),
            (inferred != declared).alias("differs"),
        )
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that can represent ``text``, or null for null input."""

    def bit_if_castable(data_type: DataType) -> Column:
        return F.nvl2(text.try_cast(data_type), F.lit(_TYPE_BITS[data_type]), F.lit(0))

    integer_mask = bit_if_castable(INT) + bit_if_castable(BIGINT) + _TYPE_BITS[DOUBLE]
    return _TYPE_BITS[TEXT] + (
        F.when(matches_type_pattern(text, INT), integer_mask)
        .when(matches_type_pattern(text, DOUBLE), _TYPE_BITS[DOUBLE])
        .when(matches_type_pattern(text, TIMESTAMP_NTZ), bit_if_castable(TIMESTAMP_NTZ))
        .when(text.isNotNull(), 0)
    )

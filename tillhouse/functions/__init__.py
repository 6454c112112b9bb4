"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots literally. A Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value

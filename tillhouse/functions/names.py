"""Column name normalization for DataFrames and file headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that source systems use to separate words in column names.
WORD_SEPARATORS = " -."
_UNDERSCORES = "_" * len(WORD_SEPARATORS)


def normalize_name(name: str) -> str:
    """Lowercase ``name`` and replace each separator with ``_``. Camel case is not split."""
    return name.lower().translate(str.maketrans(WORD_SEPARATORS, _UNDERSCORES))


def normalize_name_column(name: Column) -> Column:
    """Apply the :func:`normalize_name` rules to the values of a string column."""
    return F.translate(F.lower(name), WORD_SEPARATORS, _UNDERSCORES)


def name_match_key(name: str) -> str:
    """Return a key that ignores case and separators, so ``Stock-Code`` matches ``stockcode``."""
    return normalize_name(name).replace("_", "")

"""Reference SQL for cross-checking query results with DuckDB.

Each statement is stored in a ``sql`` directory next to the code it checks and reads views named
after the datasets. A ``${name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load the statement ``name`` from this package or ``extra_roots`` and expand placeholders."""
    files = [
        file
        for root in (*extra_roots, _PACKAGE_DIR)
        for file in root.glob(f"*/sql/{name}.sql")
    ]
    if len(files) != 1:
        raise LookupError(f"Expected one SQL file named {name}, found {len(files)}")
    template = files[0].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_statement(match[1], *extra_roots)}\n)",
        template,
    )

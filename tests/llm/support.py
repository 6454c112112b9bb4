"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

Document = tuple[int | None, str | None]
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate reproducible random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from ``rows`` with at most three partitions."""
    return create_df(spark, rows, "doc_id long, text string").coalesce(3)


def sort_documents(rows: Iterable[Document]) -> list[Document]:
    """Sort documents by ID (nulls last), then by text."""
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )


_DUPLICATE_TEXT = random_text(1, 40)
# Nulls, blanks, duplicate rows, duplicate IDs, boundary IDs, unusual characters and a long text.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, _DUPLICATE_TEXT),
    (4, _DUPLICATE_TEXT),
    (4, random_text(2, 30)),
    (None, random_text(3, 30)),
    (None, None),
    (None, _DUPLICATE_TEXT),
    (-(2**63), "1234 !!! 😀"),
    (2**63 - 1, _DUPLICATE_TEXT.upper()),
    (
        5,
        "İstanbul ÉCOLE Straße é no\xa0break   \x00 \x1f \x85 漢字 <|endoftext|> it's",
    ),
    (6, "word"),
    (
        7,
        "MIT License.\nMIT License.\n\n \n \nCC-BY cc by KC by apache  LICENSE # $ <b>",
    ),
    (8, random_text(4, 12_000) + " " + _DUPLICATE_TEXT),
    (9, "a b c d e " * 9 + "x" * 700),
]

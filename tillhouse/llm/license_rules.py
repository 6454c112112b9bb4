"""License detection signatures, loaded from ``license_signatures.txt``."""

from dataclasses import dataclass
from pathlib import Path

# Phrases that are always reported, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Evidence kinds in descending confidence: an SPDX tag or license URL, a sentence from the license
# text, the license name with a version or variant, the name alone, and a generic rights statement.
CONFIDENCE_BY_KIND = {
    "tag": 1.0,
    "text": 0.95,
    "version": 0.9,
    "name": 0.7,
    "hint": 0.4,
}


@dataclass(frozen=True)
class Signature:
    """A Java regex over lowercase, single-spaced words, with its license label and evidence kind.

    ``keyword`` is a word that every match contains, used to prefilter texts before the regex runs.
    """

    label: str
    kind: str
    keyword: str
    pattern: str


def read_signatures(path: str | Path) -> tuple[Signature, ...]:
    """Read signatures from a file, sorted by descending confidence and then by file order."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    rules = [
        Signature(*line.split(maxsplit=3)) for line in lines if line and line[0] != "#"
    ]
    return tuple(sorted(rules, key=lambda rule: -CONFIDENCE_BY_KIND[rule.kind]))


SIGNATURES = read_signatures(Path(__file__).with_name("license_signatures.txt"))

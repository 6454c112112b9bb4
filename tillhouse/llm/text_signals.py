"""Text quality metrics as Spark column expressions, each running in at most O(n log n) time."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WHITESPACE

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class TextSignals:
    """Text metrics available to rules. Each expression is evaluated only where a rule uses it."""

    text: Column
    # Words split on ASCII whitespace, their count, and their total length in code points.
    words: Column
    n_words: Column
    word_chars: Column
    # Number of characters in the set # * $ % & | < >.
    n_symbols: Column
    # Number of non-blank lines that duplicate an earlier line.
    n_dup_lines: Column
    # Number of words in repeated n-grams (n = REPEAT_WINDOW), including the first occurrence.
    n_repeat_words: Column

    def count(self, pattern: str) -> Column:
        """Count the matches of a Java regular expression."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")

    def share_of_lines(self, pattern: str) -> Column:
        """Return the fraction of non-blank lines that match ``pattern``.

        The result is 0 for texts with fewer than three non-blank lines.
        """

        def match_ratio(lines: Column) -> Column:
            n_matching = F.size(F.filter(lines, lambda line: line.rlike(pattern)))
            return F.when(F.size(lines) >= 3, n_matching / F.size(lines)).otherwise(0.0)

        return let(split_lines(self.text), match_ratio)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_signals(text: Column, func: Callable[[TextSignals], Column]) -> Column:
    """Apply ``func`` to the signals of ``text``, splitting it into words only once."""

    def build_signals(words: Column) -> TextSignals:
        metrics = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(
                split_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        )
        return TextSignals(text, words, *(metric.cast("long") for metric in metrics))

    return let(_split_words(text), lambda words: func(build_signals(words)))


def split_lines(text: Column) -> Column:
    """Split on line feeds and drop blank lines."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _split_words(text: Column) -> Column:
    """Normalize whitespace to spaces and split; a literal delimiter avoids the regex engine."""
    other_whitespace = WHITESPACE.replace(" ", "")
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        other_whitespace,
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start + i] for i in range(REPEAT_WINDOW)]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, skipping the sort when all n-gram hashes are distinct."""

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _count_words_in_duplicate_ngrams(words, hashes)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return let(
        F.transform(starts, lambda start: F.hash(*_ngram_at(words, start))),
        count_from_hashes,
    )


def _count_words_in_duplicate_ngrams(words: Column, hashes: Column) -> Column:
    """Count words in duplicate n-grams: sort all by hash, then only the few candidates by text."""

    def pack_hash_and_start(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.concat_ws(" ", *_ngram_at(words, start))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    packed_hashes = F.transform(hashes, pack_hash_and_start)
    candidates = _filter_duplicate_entries(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, to_ngram_struct), lambda entry: entry["text"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. Sorting the entries must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                *(key(F.get(sorted_entries, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)

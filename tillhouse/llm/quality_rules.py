"""Standard quality rules for any space-delimited script. A rule is true for texts it rejects."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.text_signals import TextSignals, split_lines

Rule = Callable[[TextSignals], Column]

BASE_RULES: dict[str, Rule] = {
    "too_few_words": lambda s: s.n_words < 10,
    "repeated_passages": lambda s: 100 * s.n_repeat_words > 20 * s.n_words,
}

RULES: dict[str, Rule] = {
    **BASE_RULES,
    "many_symbols": lambda s: s.n_symbols > 0.25 * s.n_words,
    "repeated_lines": lambda s: s.n_dup_lines
    > F.greatest(F.size(split_lines(s.text)) / 2, F.lit(2)),
    "short_words": lambda s: s.word_chars < 2 * s.n_words,
    "long_words": lambda s: s.word_chars > 15 * s.n_words,
    "small_vocabulary": lambda s: F.size(F.array_distinct(s.words)) < F.sqrt(s.n_words),
    "shouting": lambda s: s.count(r"\p{Lu}") > 0.5 * s.word_chars,
    "few_letters": lambda s: s.count(r"[^\p{L}\p{M}\s]") > 0.5 * s.word_chars,
    "broken_encoding": lambda s: s.count(r"[\x{FFFD}\x00-\x08]") > 0.01 * s.word_chars,
    "only_bullets": lambda s: s.share_of_lines(r"^\s*[-*•‣◦]\s") > 0.9,
    "trailing_ellipses": lambda s: s.share_of_lines(r"[.…](?<=\.\.\.|…)\s*$") > 0.3,
    "placeholder_text": lambda s: s.text.rlike("(?i)lorem ipsum dolor"),
}

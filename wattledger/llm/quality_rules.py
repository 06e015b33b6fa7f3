"""Rule-based quality filtering, with all threshold checks compiled into a single projection."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, try_divide, when

from wattledger.llm.text_statistics import STOP_WORDS, text_statistics


class QualityRule(NamedTuple):
    """Inclusive bounds on a `text_statistics` column, or on the ratio of two such columns."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        """Return whether the rule is violated. A zero denominator gives null, which passes."""
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return (value < lit(self.at_least)) | (value > lit(self.at_most))


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repetition", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("non_letters", "n_non_letters", per="word_chars", at_most=0.4),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("line_length", "n_words", per="n_lines", at_least=3),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_lines", "n_cut_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules on every document in a single pass inside the JVM.

    Returns the `text_statistics` of each input row, `broken_rules` with the names of the violated
    rules in `rules` order, and `kept`, which is true if there are no violations.

    Bounds are inclusive. Null or empty text has zero counts and null ratios, so it can only violate
    rules on raw counts, such as `length`. Texts are processed without truncation in O(n log n)
    time. Rows are evaluated independently: duplicate rows get identical results, null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    rule_names = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    violations = array_compact(rule_names.cast("array<string>"))
    return text_statistics(documents, stop_words).select(
        "*", violations.alias("broken_rules"), (size(violations) == 0).alias("kept")
    )

"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gridloom.llm.columns import let, text_or_empty, append_struct_fields

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as was are by this from or at an "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par au sur "
    "el y los del se las por con no una su para es al lo"
).split()

_SYMBOLS = "#*$%&|<>"
_WORD = r"[^\x20\x09-\x0D]+"
_LETTERLESS_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
_BULLET_LINE = r"^\s*[-*•‣◦▪●]"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*+$"
_NGRAM_SIZE = 3

# Each ratio is one count over another, and 0 when there is nothing to divide by.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))


@dataclass(frozen=True)
class QualityRule:
    """A document passes when `measure`, one of `COUNTS` or `RATIOS`, lies within the bounds, which are included."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"the rule {self.name} names an unknown measure, {self.measure}"
            )

    def broken(self, counts: Column) -> Column:
        """Whether a document with this struct of counts fails the rule."""
        if self.measure in RATIOS:
            value = coalesce(
                try_divide(*(counts[name] for name in RATIOS[self.measure])), lit(0.0)
            )
        else:
            value = counts[self.measure]
        too_low = lit(False) if self.at_least is None else value < self.at_least
        return too_low if self.at_most is None else too_low | (value > self.at_most)


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols", "symbol_ratio", at_most=0.1),
    QualityRule("letterless_words", "letterless_word_ratio", at_most=0.2),
    QualityRule("capitals", "capital_ratio", at_most=0.3),
    QualityRule("stop_words", "stop_word_ratio", at_least=0.02),
    QualityRule("repeated_words", "repeat_word_ratio", at_most=0.5),
    QualityRule("repeated_lines", "dup_line_ratio", at_most=0.3),
    QualityRule("bullet_lines", "bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_ratio", at_most=0.3),
)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of an array whose key another element has too, given that sorting brings equal keys together."""

    def repeated(ordered: Column) -> Column:
        def equals(value: Column, at: Column) -> Column:
            return key(value) == key(get(ordered, at))

        return F.filter(
            ordered, lambda value, at: equals(value, at - 1) | equals(value, at + 1)
        )

    return let(sort_array(values), repeated)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Sorting numbers is far cheaper than sorting words, so each window's hash and position are first packed into
    one number. Only the windows whose hashes meet are then compared word by word.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_NGRAM_SIZE)]

    packed = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE),
        lambda start: shiftleft(F.hash(*window(start)).cast("long"), 32) + start,
    )
    suspects = _filter_duplicates_by_key(packed, lambda number: shiftright(number, 32))
    suspects = transform(
        suspects, lambda number: number.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    spelled = transform(
        suspects,
        lambda start: struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        ),
    )
    starts = sort_array(
        _filter_duplicates_by_key(spelled, lambda entry: entry["words"])["start"]
    )

    def covered(ordered: Column) -> Column:
        gains = transform(
            ordered,
            lambda start, at: least(lit(_NGRAM_SIZE), start - get(ordered, at - 1)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    return when(size(words) > _NGRAM_SIZE, let(starts, covered)).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    def measured(words: Column, lines: Column) -> Column:
        def lines_like(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": lines_like(_BULLET_LINE),
            "n_ellipsis_lines": lines_like(_ELLIPSIS_LINE),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )
    all_words = regexp_extract_all(text, lit(_WORD), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: measured(words, lines))
    )


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """One expression: a struct of the text's `COUNTS`, the names of its `failed_rules` and whether it is `kept`."""

    def verdict(counts: Column) -> Column:
        failures = array(
            *(when(rule.broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return let(
            F.filter(failures, lambda name: name.isNotNull()),
            lambda failed: struct(
                *(counts[name].alias(name) for name in COUNTS),
                failed.alias("failed_rules"),
                (size(failed) == 0).alias("kept"),
            ),
        )

    return let(_compute_text_counts(text, stop_words), verdict)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Append each text's `COUNTS`, its `failed_rules` in the table's order, and whether it is `kept`.

    Words are runs without ASCII white space, and only lines with a word count. `n_dup_lines` are those equal to
    an earlier one; `n_repeat_words` lie in a three-word window that occurs twice or more. A null text is
    empty, with all counts 0. The work on a text of n words grows as n log n, and no Python runs on the rows.
    Every row is kept, repeated or not, an empty table stays empty, and an input column with a result's name is
    replaced.
    """
    return append_struct_fields(
        documents, compile_rules(text_or_empty(text_column), rules, stop_words)
    )

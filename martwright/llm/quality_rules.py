"""Rule-based quality filtering, with threshold rules compiled into a single projection.

All rules use built-in row-level expressions, so no shuffle or Python UDF is needed.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_NGRAM_SIZE = 5
# The most common function words in English, German, Spanish and French.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au ce dans du est et il le les pas pour qui sur une
    """.split())
# Common English insults. Only counted by default; add a rule on ``n_insults`` to filter on them.
INSULTS = frozenset(
    "cretin idiot imbecile jerk loser moron pathetic scum stupid worthless".split()
)
TRAILING_PUNCTUATION = ".,!?"


@dataclass(frozen=True)
class WordLists:
    """Lowercase word lists; title case and uppercase variants also match."""

    stop_words: Collection[str] = STOP_WORDS
    insults: Collection[str] = INSULTS


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one metric, applied to texts with at least ``from_words`` words."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0

    def is_broken(self, measures: dict[str, Column]) -> Column:
        """Return a boolean column that is true where the given metrics violate this rule."""
        if self.measure not in measures:
            raise ValueError(
                f"Unknown measure {self.measure}; choose from {', '.join(measures)}."
            )
        is_applicable = measures["n_words"] >= self.from_words
        return is_applicable & ~measures[self.measure].between(
            self.at_least, self.at_most
        )


RULES = (
    Rule("n_words", at_least=10),
    Rule("mean_word_length", at_least=2.5, at_most=12),
    Rule("symbol_ratio", at_most=0.25),
    Rule("capital_ratio", at_most=0.5),
    Rule("stop_word_ratio", at_least=0.02, from_words=50),
    Rule("repeat_word_ratio", at_most=0.2),
    Rule("duplicate_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9, from_words=50),
    Rule("ellipsis_line_ratio", at_most=0.5, from_words=50),
)
# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def measure_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, word_lists: WordLists = WordLists()
) -> DataFrame:
    """Add count and ratio metrics, ``broken_rules`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace, and blank lines are ignored. All counts and ratios are 0
    for null or empty text. Each row is evaluated independently on its full text, so duplicate rows
    get the same result. Existing columns with the same names are replaced.
    """
    quality_cols = F.inline(
        F.array(_evaluate_rules(text_or_empty(), rules, word_lists))
    )
    return docs.drop(*docs.select(quality_cols).columns).select("*", quality_cols)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, word_lists: WordLists = WordLists()
) -> DataFrame:
    """Return the documents that pass every rule, unchanged."""
    return docs.filter(_evaluate_rules(text_or_empty(), rules, word_lists)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], word_lists: WordLists
) -> Column:
    def evaluate_parsed_text(parsed: Column) -> Column:
        counts = _compute_text_counts(
            text, parsed["words"], parsed["lines"], word_lists
        )
        counts_struct = F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )
        return _let(
            counts_struct,
            lambda values: evaluate_counts({name: values[name] for name in counts}),
        )

    def evaluate_counts(counts: dict[str, Column]) -> Column:
        measures = counts | {
            name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
        checks = [F.when(rule.is_broken(measures), rule.measure) for rule in rules]
        violations = F.array_compact(F.array(*checks).cast("array<string>"))
        columns = measures | {
            "broken_rules": violations,
            "kept": F.size(violations) == 0,
        }
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        F.struct(words.alias("words"), lines.alias("lines")), evaluate_parsed_text
    )


def _count_listed_words(
    words: Column, word_list: Collection[str], punctuation: str = ""
) -> Column:
    case_variants = {
        variant for word in word_list for variant in (word, word.title(), word.upper())
    }
    all_variants = sorted(
        variant + suffix for variant in case_variants for suffix in ("", *punctuation)
    )
    return F.size(F.filter(words, lambda word: word.isin(all_variants)))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, word_lists: WordLists
) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": _count_listed_words(words, word_lists.stop_words),
        "n_insults": _count_listed_words(
            words, word_lists.insults, TRAILING_PUNCTUATION
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def get_ngram(start: Column) -> Column:
        return F.array_join(F.slice(words, start, REPEAT_NGRAM_SIZE), " ")

    def count_covered(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            _let(_find_duplicate_positions(ngrams), _count_covered_words)
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_NGRAM_SIZE + 1), get_ngram
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, _let(ngrams, count_covered)
    ).otherwise(0)


def _find_duplicate_positions(ngrams: Column) -> Column:
    """Return the ascending indices of all duplicated n-grams; sorting makes duplicates adjacent."""

    def keep_adjacent_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["window"] == F.get(sorted_ngrams, i - 1)["window"])
            | (entry["window"] == F.get(sorted_ngrams, i + 1)["window"]),
        )

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    return F.sort_array(_let(F.sort_array(indexed), keep_adjacent_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(
            F.get(starts, i + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)
